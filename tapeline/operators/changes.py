"""CDC log operators: parse and order change events, then derive current state or version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    max_by,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from tapeline.catalog import Columns, TableSpec
from tapeline.functions.epochs import from_epoch
from tapeline.functions.numbers import floor_div
from tapeline.operators.blocks import with_balanced_blocks
from tapeline.operators.envelopes import (
    CREATE,
    DELETE,
    ID_COLUMNS,
    OPS,
    SNAPSHOT_READ,
    SOURCE_COLUMNS,
    UPDATE,
    after_image,
    parse_envelopes,
    presence_marker,
    row_id,
    with_raw_fields,
)
from tapeline.operators.joins import join_summary
from tapeline.operators.mirroring import differing_field_names
from tapeline.operators.ranking import latest_by
from tapeline.operators.sequences import (
    MIN,
    SERIAL_BLOCK_SIZE,
    SUM,
    RunningAggregate,
    with_previous,
    with_running_aggregates,
)
from tapeline.workspace import materialize

_ROW_KEY = ["id", "table_name"]


def change_order() -> Column:
    """Return the sort key for changes: capture time (nulls first), then offset and partition."""
    return array("ts_ms", "msg_offset", "msg_partition")


def _with_change_blocks(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Add the ``sequence`` sort key and a ``block`` column that splits hot keys into ordered blocks."""
    blocked = with_balanced_blocks(
        materialize(changes),
        keys,
        "ts_ms",
        lane=floor_div(col("msg_offset"), SERIAL_BLOCK_SIZE),
    )
    return blocked.withColumn("sequence", change_order()).drop("stretch", "crowded")


def parse_changes(
    messages: DataFrame,
    after: Columns = ID_COLUMNS,
    before: Columns = ID_COLUMNS,
    unwrap: bool = False,
    **object_schemas: Columns,
) -> DataFrame:
    """Parse envelopes and keep those with a known op and an integer row id, which is added as ``id``."""
    envelopes = parse_envelopes(
        messages, unwrap, before=before, after=after, **object_schemas
    ).withColumn("id", row_id())
    return envelopes.filter(col("op").isin(*OPS) & col("id").isNotNull())


def state_columns(table: TableSpec) -> Columns:
    """Return the table's row schema plus the op and capture time of the change that produced the row."""
    return table.row | {"op": "string", "ts_ms": "bigint"}


def row_changes(
    messages: DataFrame, table: TableSpec, unwrap: bool = False
) -> DataFrame:
    """Return one row per change in the table's storage schema, with its sort key as ``sequence``."""
    value_columns = [
        column
        for name, column in zip(table.row, after_image(table), strict=True)
        if name != "id"
    ]
    return parse_changes(
        messages, table.row, unwrap=unwrap, source={}, transaction={}
    ).select(
        "id",
        *value_columns,
        presence_marker("source"),
        "op",
        "ts_ms",
        presence_marker("transaction"),
        change_order().alias("sequence"),
    )


def row_creates(
    messages: DataFrame, table: TableSpec, unwrap: bool = False
) -> DataFrame:
    """Return only the create events from ``row_changes``."""
    return row_changes(messages, table, unwrap).filter(col("op") == CREATE)


def get_current_rows(changes: DataFrame, table: TableSpec) -> DataFrame:
    """Return the latest state of each id from flattened ``changes``, excluding deleted rows."""
    latest_changes = latest_by(
        changes.select(*state_columns(table), "sequence"), ["id"], "sequence"
    )
    return latest_changes.filter(col("op") != DELETE).drop("sequence")


def count_merge_actions(latest_changes: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with the insert, update and delete counts for merging ``latest_changes`` into ``target``."""
    is_matched = col("_known").isNotNull()
    is_delete = col("op") == DELETE
    return latest_changes.join(
        target.select("id", lit(True).alias("_known")), "id", "left"
    ).agg(
        count_if(~is_matched & ~is_delete).alias("inserted"),
        count_if(is_matched & ~is_delete).alias("updated"),
        count_if(is_matched & is_delete).alias("deleted"),
    )


def deduplicate_envelopes(envelopes: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate redelivered messages, returning ``columns`` with the lowest (offset, partition) of each.

    Groups by a SHA-256 digest of the value to avoid shuffling the JSON text.
    """
    position = struct("msg_offset", "msg_partition").alias("_position")
    projected = envelopes.select(
        unhex(sha2("value", 256)).alias("_digest"), "topic", *columns, position
    )
    deduplicated = projected.groupBy(*projected.columns[:-1]).agg(
        F.min("_position").alias("_position")
    )
    return deduplicated.select(*projected.columns[2:-1], "_position.*")


def normalize_change_log(messages: DataFrame) -> DataFrame:
    """Return one row per message position that holds a change, with the row image and source metadata as JSON."""
    is_delete = col("op") == DELETE
    distinct_messages = messages.select(
        "table_name", "msg_partition", "msg_offset", "value"
    ).distinct()
    return with_raw_fields(
        parse_changes(distinct_messages, source=SOURCE_COLUMNS),
        "before",
        "after",
        "source",
    ).select(
        "table_name",
        "msg_partition",
        "msg_offset",
        "id",
        "op",
        when(is_delete, "delete").otherwise("upsert").alias("action"),
        "ts_ms",
        col("source.lsn").alias("lsn"),
        col("source.txId").alias("tx_id"),
        when(is_delete, col("before_json"))
        .otherwise(col("after_json"))
        .alias("row_json"),
        "source_json",
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each row, with its ``id``, ``op`` and the row's count of ``deliveries``.

    Deletes are retained, so replaying the compacted log is equivalent to replaying the full log.
    """
    changes = parse_changes(messages).select(
        *messages.columns, "id", "op", change_order().alias("sequence")
    )
    return latest_by(
        changes, _ROW_KEY, "sequence", count("*").alias("deliveries")
    ).drop("sequence")


def summarize_transactions(messages: DataFrame) -> DataFrame:
    """Summarize each source transaction: change counts by op, tables and rows affected, LSN range and commit time."""
    changes = deduplicate_envelopes(
        parse_changes(messages, source=SOURCE_COLUMNS).filter(
            col("source.txId").isNotNull()
        ),
        "table_name",
        "id",
        "op",
        col("source.txId").alias("tx_id"),
        col("source.lsn").alias("lsn"),
        col("source.ts_ms").alias("commit_ms"),
    )
    op_by_count_column = {
        "creates": CREATE,
        "snapshot_reads": SNAPSHOT_READ,
        "updates": UPDATE,
        "deletes": DELETE,
    }
    row_stats = changes.groupBy("tx_id", "table_name", "id").agg(
        *[
            count_if(col("op") == op).alias(name)
            for name, op in op_by_count_column.items()
        ],
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
        F.max("commit_ms").alias("commit_ms"),
    )
    return row_stats.groupBy("tx_id").agg(
        *[F.sum(name).alias(name) for name in op_by_count_column],
        size(collect_set("table_name")).cast("bigint").alias("tables_touched"),
        count("*").alias("rows_touched"),
        F.min("first_lsn").alias("first_lsn"),
        F.max("last_lsn").alias("last_lsn"),
        from_epoch(F.max("commit_ms"), "ms").alias("committed_at"),
    )


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: number each ``id``'s upserts as ``version`` and add their validity intervals.

    ``changes`` must be deduplicated and have capture times. A delete closes an interval without opening a new one.
    """
    is_upsert = col("op") != DELETE
    timeline = with_running_aggregates(
        _with_change_blocks(changes, ["id"]),
        ["id"],
        "sequence",
        col("block"),
        version=RunningAggregate(SUM, is_upsert.cast("bigint")),
        valid_to_ms=RunningAggregate(MIN, col("ts_ms"), inclusive=False, backward=True),
    )
    validity_columns = {
        "valid_from_ms": col("ts_ms"),
        "is_current": col("valid_to_ms").isNull(),
    }
    return (
        timeline.filter(is_upsert)
        .withColumns(validity_columns)
        .drop("sequence", "block")
    )


def compute_column_diffs(messages: DataFrame, fields: list[str]) -> DataFrame:
    """Return one row for each of the numeric ``fields`` changed by an update, with its old and new values."""
    row_schema = ID_COLUMNS | dict.fromkeys(fields, "double")
    updates = parse_envelopes(messages, before=row_schema, after=row_schema).filter(
        (col("op") == UPDATE) & col("before").isNotNull() & col("after.id").isNotNull()
    )
    value_pairs = [
        struct(
            lit(name).alias("field"),
            col(f"before.{name}").alias("old_value"),
            col(f"after.{name}").alias("new_value"),
        )
        for name in fields
    ]
    diffs = updates.select("*", inline(array(*value_pairs))).filter(
        ~col("old_value").eqNullSafe(col("new_value"))
    )
    deduplicated = deduplicate_envelopes(
        diffs, "field", "after.id", "ts_ms", "old_value", "new_value"
    )
    return deduplicated.select(
        "msg_partition", "msg_offset", "field", "id", "ts_ms", "old_value", "new_value"
    )


def find_stale_before_images(messages: DataFrame, table: TableSpec) -> DataFrame:
    """Find updates whose before image differs from the previous after image, listing the ``differing_columns``.

    The op sequence of such a row is still valid, so this mismatch is the only sign of a lost update.
    """
    parsed = parse_changes(messages, before=table.row, after=table.row)
    after = when(col("op") != DELETE, col("after")).alias("after")
    changes = _with_change_blocks(
        deduplicate_envelopes(parsed, "id", "op", "ts_ms", "before", after), ["id"]
    )
    before = col("before")
    previous_after = col("previous.after")
    is_stale = (col("op") == UPDATE) & (before != previous_after)
    differing_columns = differing_field_names(before, previous_after, table.row).alias(
        "differing_columns"
    )
    return with_previous(
        changes, ["id"], "sequence", col("block"), ["after"], keep=is_stale
    ).select("msg_partition", "msg_offset", "id", "ts_ms", differing_columns)


def _get_distinct_ops(messages: DataFrame) -> DataFrame:
    return deduplicate_envelopes(parse_changes(messages), *_ROW_KEY, "op", "ts_ms")


def find_sequence_violations(messages: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Find invalid op transitions, and updates or deletes of rows that were never created.

    ``stored_ids`` lists the ``table_name`` and ``id`` of the rows that existed before the log began.
    """
    op = col("op")
    previous_op = col("previous.op")
    is_update_or_delete = op.isin(UPDATE, DELETE)
    violation = (
        when((op == CREATE) & (previous_op != DELETE), "create_on_live")
        .when(is_update_or_delete & (previous_op == DELETE), "change_after_delete")
        .when(is_update_or_delete & previous_op.isNull(), "unknown_row")
    )
    changes = _with_change_blocks(_get_distinct_ops(messages), _ROW_KEY)
    candidates = materialize(
        with_previous(
            changes,
            _ROW_KEY,
            "sequence",
            col("block"),
            ["op"],
            keep=violation.isNotNull(),
        ).select(
            "table_name",
            "msg_partition",
            "msg_offset",
            "id",
            "op",
            previous_op.alias("previous_op"),
            violation.alias("fault"),
        )
    )
    # When there are few unknown rows, Spark broadcasts them and avoids shuffling the store.
    is_first = col("previous_op").isNull()
    matched_ids = stored_ids.join(candidates.filter(is_first), _ROW_KEY, "left_semi")
    return candidates.filter(~is_first).unionByName(
        candidates.filter(is_first).join(matched_ids, _ROW_KEY, "left_anti")
    )


def find_rows_changed_since_create(messages: DataFrame) -> DataFrame:
    """Find rows whose latest change is not a create, and count the changes since their latest create."""
    changes = materialize(_get_distinct_ops(messages)).withColumn(
        "sequence", change_order()
    )
    is_create = col("op") == CREATE
    create_sequence = col("created")
    latest_creates = (
        changes.filter(is_create)
        .groupBy(*_ROW_KEY)
        .agg(F.max("sequence").alias("created"))
    )
    changed_rows = (
        join_summary(changes.filter(~is_create), latest_creates, _ROW_KEY, "left")
        .filter(create_sequence.isNull() | (col("sequence") > create_sequence))
        .groupBy(*_ROW_KEY, create_sequence.isNotNull().alias("has_create"))
        .agg(
            count("*").alias("skipped_changes"),
            max_by(struct("op", "ts_ms"), "sequence").alias("last"),
        )
    )
    is_deleted = col("last.op") == DELETE
    drift = (
        when(~col("has_create"), "missed")
        .when(is_deleted, "deleted")
        .otherwise("outdated")
    )
    return changed_rows.filter(col("has_create") | ~is_deleted).select(
        "table_name",
        "id",
        drift.alias("drift"),
        "skipped_changes",
        col("last.ts_ms").alias("last_ts_ms"),
    )
