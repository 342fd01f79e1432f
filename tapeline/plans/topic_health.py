"""Topic health jobs: message volume, lag and data quality of the CDC topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tapeline.catalog import POSITION_COLUMNS, TABLES
from tapeline.operators import topics
from tapeline.operators.envelopes import with_table_name
from tapeline.operators.sequences import find_gaps
from tapeline.sinks.keyed import KeyedTable
from tapeline.sinks.parquet import publish
from tapeline.sources.archive import read_messages, stream_messages
from tapeline.streaming.runner import Streams
from tapeline.workspace import resolve_output_folder


def change_dedupe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the message archive, with a delivery count for each message."""
    deduplicated_df = topics.deduplicate_messages(read_messages(spark, data_dir))
    return publish(
        deduplicated_df, resolve_output_folder(spark, out_dir) / "distinct_messages"
    ).drop("msg_key", "value")


def change_op_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by topic and operation, including those that a create-only stream filters out."""
    return topics.count_ops(read_messages(spark, data_dir))


def change_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that would be silently dropped or stored without a key, with the rejection reason."""
    rejected_df = topics.find_rejected_messages(
        with_table_name(read_messages(spark, data_dir, *TABLES))
    ).distinct()
    return publish(
        rejected_df, resolve_output_folder(spark, out_dir) / "change_rejects"
    ).select(
        "table_name",
        *POSITION_COLUMNS,
        "msg_time",
        "reason",
        length("value").cast("bigint").alias("value_bytes")
    )


def change_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming fields that have drifted from their table's schema, and when the drift was first seen."""
    return topics.detect_schema_drift(
        with_table_name(read_messages(spark, data_dir, *TABLES))
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each topic partition, which indicate message loss."""
    offsets_df = (
        read_messages(spark, data_dir).select(*topics.POSITION, "msg_time").distinct()
    )
    return find_gaps(offsets_df, ["topic", "msg_partition"], "msg_offset", "msg_time")


def topic_key_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows whose changes may arrive out of order because they are incorrectly keyed or span partitions."""
    return topics.find_key_violations(
        with_table_name(read_messages(spark, data_dir, *TABLES))
    )


def stream_topic_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of hourly message and byte counts per topic."""
    output_folder = resolve_output_folder(spark, out_dir)
    traffic_df = topics.compute_hourly_traffic(stream_messages(spark, data_dir))
    rates_table = KeyedTable(
        output_folder / "topic_rates", dict(traffic_df.dtypes), ["topic", "hour_start"]
    )
    with Streams(output_folder) as streams:
        streams.upsert("topic_rates", traffic_df, rates_table)
    return rates_table.read()


def approx_change_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag from source commit to message arrival, per topic and hour."""
    return topics.estimate_hourly_lag(read_messages(spark, data_dir))


def approx_hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: rows that change often enough to skew their topic partition."""
    return topics.find_hot_keys(
        with_table_name(read_messages(spark, data_dir, *TABLES))
    )
