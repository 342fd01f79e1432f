"""Health checks for CDC topics: redeliveries, rejects, schema drift, lag, key violations and hot keys."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    call_function,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    from_json,
    inline,
    length,
    lit,
    map_filter,
    map_keys,
    schema_of_variant,
    sha2,
    struct,
    substring_index,
    transform,
    try_subtract,
    unhex,
    when,
    zeroifnull,
)

from tapeline.catalog import TABLES, TableSpec, to_struct_ddl
from tapeline.functions.epochs import MILLISECOND, truncate_to_hour, to_micros
from tapeline.functions.json_values import parse_json_strict, with_once
from tapeline.functions.numbers import floor_div
from tapeline.operators.changes import parse_changes
from tapeline.operators.envelopes import (
    DELETE,
    ID_COLUMNS,
    OPS,
    SOURCE_COLUMNS,
    message_text,
    parse_envelopes,
    row_id,
)
from tapeline.operators.quantiles import estimate_percentiles

POSITION = ("topic", "msg_partition", "msg_offset")

# Accepted JSON types for each Spark column type. String columns accept any type.
_ACCEPTED_TYPE_PATTERNS = {
    "bigint": "VOID|BIGINT",
    "int": "VOID|BIGINT",
    "double": "VOID|BIGINT|DECIMAL|DOUBLE",
}


def _occurrence_aggregates() -> list[Column]:
    return [
        count("*").alias("messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    ]


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep the first delivery of each message, with counts of its ``deliveries`` and distinct ``positions``.

    Messages in a topic are deduplicated by value. Tombstones have no value, so they use partition and offset.
    """
    tombstone_position = when(
        col("value").isNull(), struct("msg_offset", "msg_partition")
    )
    dedup_key = struct(
        unhex(sha2("value", 256)).alias("digest"),
        "topic",
        tombstone_position.alias("tombstone"),
    )
    keyed_df = messages.withColumn("message", dedup_key)
    first_deliveries = keyed_df.groupBy("message").agg(
        F.min(
            struct("msg_offset", "msg_partition", "msg_time", "msg_key", "value")
        ).alias("first"),
        count("*").alias("deliveries"),
    )
    # Counting distinct positions takes two shuffles, so do it separately to keep message values out of them.
    position_counts = keyed_df.groupBy("message").agg(
        count_distinct("msg_partition", "msg_offset").alias("positions")
    )
    deduplicated_df = first_deliveries.join(position_counts, "message").select(
        "*", "message.topic", "first.*"
    )
    return deduplicated_df.select(*messages.columns, "deliveries", "positions")


def count_ops(messages: DataFrame) -> DataFrame:
    """Count distinct partition offsets per topic and ``kind``: a CDC operation, 'tombstone' or 'other'."""
    kind = (
        when(col("value").isNull(), "tombstone")
        .when(col("op").isin(*OPS), col("op"))
        .otherwise("other")
    )
    classified_df = (
        parse_envelopes(messages)
        .select(*POSITION, "msg_time", kind.alias("kind"))
        .distinct()
    )
    return classified_df.groupBy("topic", "kind").agg(*_occurrence_aggregates())


def find_rejected_messages(messages: DataFrame, unwrap: bool = False) -> DataFrame:
    """Return messages that are neither change events nor tombstones, with the first matching rejection ``reason``.

    With ``unwrap``, schema-and-payload wrappers are accepted and the inner envelope is validated.
    """
    row_image = when(col("op") == DELETE, col("before")).otherwise(col("after"))
    reason = (
        when(~col("is_object"), "not_json")
        .when(col("wrapped") & lit(not unwrap), "wrapped")
        .when(col("op").isNull() | ~col("op").isin(*OPS), "bad_op")
        .when(row_image.isNull(), "no_row")
        .when(row_id().isNull(), "no_key")
    )
    envelopes = parse_envelopes(
        messages.filter(col("value").isNotNull()),
        unwrap,
        before=ID_COLUMNS,
        after=ID_COLUMNS,
    )
    return envelopes.select(*messages.columns, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )


def detect_schema_drift(
    messages: DataFrame, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Count distinct partition offsets per table, after-image field and issue: 'unknown', 'missing' or 'wrong_type'."""
    accepted_types = {
        table.name: {
            name: _ACCEPTED_TYPE_PATTERNS.get(sql_type)
            for name, sql_type in table.row.items()
        }
        for table in tables
    }
    expected_schema = from_json(
        lit(json.dumps(accepted_types)), "map<string, map<string, string>>"
    )[col("table_name")]
    row, schema = col("_row"), col("_schema")

    def has_wrong_type(field: Column, value: Column) -> Column:
        return ~schema[field].contains(
            substring_index(schema_of_variant(value), "(", 1)
        )

    fields_by_issue = {
        "unknown": array_except(map_keys(row), map_keys(schema)),
        "missing": array_except(map_keys(schema), map_keys(row)),
        "wrong_type": map_keys(map_filter(row, has_wrong_type)),
    }

    def build_issue_structs(issue: str) -> Column:
        return transform(
            fields_by_issue[issue],
            lambda field: struct(field.alias("field"), lit(issue).alias("issue")),
        )

    return (
        with_once(
            messages,
            "_row",
            parse_json_strict(message_text(), "struct<after map<string, variant>>")[
                "after"
            ],
        )
        .withColumn("_schema", expected_schema)
        .select(
            *POSITION,
            "msg_time",
            "table_name",
            inline(concat(*map(build_issue_structs, fields_by_issue))),
        )
        .distinct()
        .groupBy("table_name", "field", "issue")
        .agg(*_occurrence_aggregates())
    )


def compute_hourly_traffic(messages: DataFrame) -> DataFrame:
    """Count deliveries, tombstones and bytes per topic and arrival hour. Supports batch and streaming input."""
    value_size = zeroifnull(length("value")).cast("bigint")
    return messages.groupBy(
        "topic", truncate_to_hour(col("msg_time")).alias("hour_start")
    ).agg(
        count("*").alias("deliveries"),
        count_if(col("value").isNull()).alias("tombstones"),
        F.sum(value_size).alias("value_bytes"),
        F.max(value_size).alias("largest_value"),
    )


def estimate_hourly_lag(messages: DataFrame) -> DataFrame:
    """Estimate percentiles of the lag from source commit to arrival, in milliseconds, per topic and arrival hour."""
    lag_ms = try_subtract(
        floor_div(to_micros(col("msg_time")), MILLISECOND), col("source.ts_ms")
    )
    lag_df = (
        parse_envelopes(messages, source=SOURCE_COLUMNS)
        .filter(col("source.ts_ms").isNotNull())
        .select(
            *POSITION,
            truncate_to_hour(col("msg_time")).alias("hour_start"),
            lag_ms.alias("lag"),
        )
        .distinct()
    )
    return lag_df.groupBy("topic", "hour_start").agg(
        count("*").alias("messages"),
        F.max("lag").alias("max_lag_ms"),
        *estimate_percentiles(col("lag"), p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
    )


def find_key_violations(messages: DataFrame) -> DataFrame:
    """Find row ids whose change events span multiple partitions or have a missing or mismatched message key.

    Kafka guarantees ordering only within a partition and compacts topics by key, so a consumer relying on
    either would end up with the wrong version of these rows. Each partition offset is counted once.
    """
    message_key = parse_json_strict(
        col("msg_key").cast("string"), to_struct_ddl(ID_COLUMNS)
    )["id"].alias("key")
    changes = (
        parse_changes(messages)
        .select("table_name", "id", "msg_partition", "msg_offset", message_key)
        .distinct()
    )
    counts = {
        "changes": count("*"),
        "without_key": count_if(col("key").isNull()),
        "wrong_key": count_if(col("key") != col("id")),
    }
    return (
        changes.groupBy("table_name", "id")
        .agg(
            count_distinct("msg_partition").alias("partitions"),
            *[counts[name].alias(name) for name in counts],
        )
        .filter("partitions > 1 OR without_key > 0 OR wrong_key > 0")
    )


def find_hot_keys(
    messages: DataFrame, min_fraction: float = 0.015, max_items_tracked: int = 4096
) -> DataFrame:
    """Find ids that account for at least ``min_fraction`` of the change events in their topic partition.

    Only a frequent-items sketch of ``max_items_tracked`` ids per partition is shuffled. Its count error
    is less than ``3.5 / max_items_tracked`` of the partition's change events.
    """
    num_candidates = min(int(2 / min_fraction), max_items_tracked)
    partition_stats = (
        parse_changes(messages)
        .groupBy("table_name", "msg_partition")
        .agg(
            count("*").alias("partition_changes"),
            call_function(
                "approx_top_k", col("id"), lit(num_candidates), lit(max_items_tracked)
            ).alias("frequent"),
        )
    )
    return partition_stats.select(
        "table_name",
        "msg_partition",
        inline("frequent").alias("id", "changes"),
        "partition_changes",
    ).filter(col("changes") >= min_fraction * col("partition_changes"))
