"""Kafka source for CDC topics. Requires the Spark Kafka connector on the classpath."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tapeline.catalog import TableSpec
from tapeline.functions.epochs import from_micros


def build_subscription_options(
    tables: Sequence[TableSpec], options: Mapping[str, str]
) -> dict[str, str]:
    """Build reader options for the tables' topics. Queries without a checkpoint default to the earliest offsets."""
    return {
        "startingOffsets": "earliest",
        **options,
        "subscribe": ",".join(table.topic for table in tables),
    }


def as_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema that the CDC operators expect."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        from_micros(unix_micros("timestamp")).alias("msg_time"),
        col("key").alias("msg_key"),
        "value",
    )


def stream_topics(
    spark: SparkSession, tables: Sequence[TableSpec], options: Mapping[str, str]
) -> DataFrame:
    """Subscribe to the tables' topics. ``options`` sets the bootstrap servers, credentials and any rate limit."""
    return as_messages(
        spark.readStream.format("kafka")
        .options(**build_subscription_options(tables, options))
        .load()
    )
