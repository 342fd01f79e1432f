"""CDC envelopes: JSON messages that carry the before and after images of a changed row.

All operators here are projections or filters, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    format_string,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    when,
)

from tapeline.catalog import TABLES, Columns, TableSpec, to_struct_ddl
from tapeline.functions.epochs import MILLISECOND, from_epoch, to_micros
from tapeline.functions.json_values import (
    OTHER_FIELDS,
    extract_unknown_fields,
    parse_json_strict,
    with_once,
)
from tapeline.functions.numbers import floor_div, number_from_text, plain_decimal

CREATE = "c"
SNAPSHOT_READ = "r"
UPDATE = "u"
DELETE = "d"
OPS = (CREATE, SNAPSHOT_READ, UPDATE, DELETE)

ID_COLUMNS: Columns = {"id": "bigint"}

# Envelope source metadata: commit time, transaction id and log sequence number.
SOURCE_COLUMNS: Columns = {"ts_ms": "bigint", "txId": "bigint", "lsn": "bigint"}


def message_text() -> Column:
    """Return the message value as a string, which may not be valid UTF-8."""
    return col("value").cast("string")


def with_table_name(
    messages: DataFrame, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Add ``table_name`` by mapping each message's topic to its source table."""
    topic_to_table = create_map(
        *[lit(name) for table in tables for name in (table.topic, table.name)]
    )
    return messages.withColumn("table_name", topic_to_table[col("topic")])


def parse_envelopes(
    messages: DataFrame, unwrap: bool = False, **object_schemas: Columns
) -> DataFrame:
    """Parse each message's envelope into columns. Missing or wrongly typed fields become null.

    Adds ``op``, ``ts_ms`` and whichever of ``before``, ``after``, ``source`` and ``transaction``
    are given in ``object_schemas``, with the columns to read from each; the parser skips the rest.
    ``is_object`` is false if the value is not a single complete JSON object. ``wrapped`` is true if
    the envelope is inside a schema/payload wrapper, whose payload is extracted only with ``unwrap``.
    """
    envelope_schema: Columns = {"op": "string", "ts_ms": "bigint"} | {
        name: to_struct_ddl(columns) for name, columns in object_schemas.items()
    }
    schema = to_struct_ddl(
        envelope_schema | {"payload": to_struct_ddl(envelope_schema if unwrap else {})}
    )
    root = col("_json")
    payload = col("_json.payload")
    is_wrapped = root["op"].isNull() & payload.isNotNull()
    fields = {name: root[name] for name in envelope_schema}
    if unwrap:
        fields = {
            name: when(is_wrapped, payload[name]).otherwise(field)
            for name, field in fields.items()
        }
    parsed = with_once(messages, "_json", parse_json_strict(message_text(), schema))
    return parsed.withColumns(
        fields | {"is_object": root.isNotNull(), "wrapped": is_wrapped}
    ).drop("_json")


def with_raw_fields(envelopes: DataFrame, *fields: str) -> DataFrame:
    """Add ``<field>_json`` to parsed envelopes: the field's full JSON text, or null if it is not an object."""
    with_raw = with_once(
        envelopes,
        "_raw",
        from_json(message_text(), to_struct_ddl(dict.fromkeys(fields, "string"))),
    )
    json_columns = {
        f"{name}_json": when(col(name).isNotNull(), col(f"_raw.{name}"))
        for name in fields
    }
    return with_raw.withColumns(json_columns).drop("_raw")


def row_id() -> Column:
    """Return the changed row's id: from the before image for deletes, otherwise from the after image."""
    return when(col("op") == DELETE, col("before.id")).otherwise(col("after.id"))


def after_image(table: TableSpec) -> list[Column]:
    """Return the after image of a parsed envelope as one expression per table column."""

    def extract_field(name: str) -> Column:
        value = col(f"after.{name}")
        if name not in table.numeric_text:
            return value
        # Spark renders very small and very large JSON numbers in scientific notation; quoted strings stay unchanged.
        is_reformatted = value.rlike(r"^-?\d\.\d+E-?\d+$") & ~message_text().contains(
            format_string('"%s"', value)
        )
        return when(is_reformatted, plain_decimal(value.try_cast("double"))).otherwise(
            value
        )

    return [extract_field(name).alias(name) for name in table.row]


def presence_marker(name: str) -> Column:
    """Return the stored marker for an envelope object: '{}' if it is present, otherwise null."""
    return when(col(name).isNotNull(), "{}").alias(name)


def extract_created_rows(
    messages: DataFrame,
    table: TableSpec,
    keep: Sequence[str] = (),
    ops: Sequence[str] = (CREATE,),
    unwrap: bool = False,
    raw_metadata: bool = False,
) -> DataFrame:
    """Return one row per create in the table's storage schema, preceded by the message columns in ``keep``.

    By default, ``source`` and ``transaction`` hold only a ``presence_marker``. With ``raw_metadata``
    they hold the full objects as JSON text.
    """
    envelopes = parse_envelopes(
        messages, unwrap, after=table.row, source={}, transaction={}
    )
    creates = envelopes.filter(col("op").isin(*ops) & col("after").isNotNull())
    source = presence_marker("source")
    transaction = presence_marker("transaction")
    if raw_metadata:
        creates = with_raw_fields(creates, "source", "transaction")
        source = col("source_json").alias("source")
        transaction = col("transaction_json").alias("transaction")
    return creates.select(
        *keep, *after_image(table), source, "op", "ts_ms", transaction
    )


def extract_rows_with_extra_fields(
    messages: DataFrame, table: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the after image of each create, snapshot read and update, including fields not in the table schema."""
    rows = extract_created_rows(
        messages, table, ["value", *keep], ops=(CREATE, SNAPSHOT_READ, UPDATE)
    )
    after_fields = from_json(message_text(), "after map<string, variant>")["after"]
    return rows.withColumn(
        OTHER_FIELDS, extract_unknown_fields(after_fields, table.row)
    ).drop("value")


def cast_columns(df: DataFrame, table: TableSpec, time_unit: str) -> DataFrame:
    """Cast numeric strings to numbers, and epoch integers in ``time_unit`` ('us' or 'ms') to timestamps."""
    numeric_columns = {name: number_from_text(col(name)) for name in table.numeric_text}
    return df.withColumns(
        numeric_columns | {name: from_epoch(name, time_unit) for name in table.times}
    )


def build_create_messages(
    df: DataFrame, table: TableSpec, capture_time_column: str, num_partitions: int = 64
) -> DataFrame:
    """Build one create message per row, for a source table without a CDC connector.

    The row id is used as the offset, so republishing a row produces the same partition and offset.
    """
    ts_ms = floor_div(to_micros(col(capture_time_column)), MILLISECOND).alias("ts_ms")
    envelope = struct(
        lit(None).alias("before"),
        struct(*table.row).alias("after"),
        struct(lit(table.name).alias("table"), ts_ms).alias("source"),
        lit(CREATE).alias("op"),
        ts_ms,
        lit(None).alias("transaction"),
    )
    return df.select(
        lit(table.topic).alias("topic"),
        pmod("id", lit(num_partitions)).alias("msg_partition"),
        col("id").alias("msg_offset"),
        col(capture_time_column).alias("msg_time"),
        to_json(struct("id")).cast("binary").alias("msg_key"),
        to_json(envelope, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )
