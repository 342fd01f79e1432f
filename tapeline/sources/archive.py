"""Parquet readers. Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeline.catalog import (
    MESSAGE_COLUMNS,
    RESPONSE_COLUMNS,
    Columns,
    TableSpec,
    to_ddl,
)
from tapeline.workspace import Folder

RESPONSES = "api_responses"
MESSAGES = "change_messages"

BATCH_BYTES = 1 << 40


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_files(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read ``columns`` from the Parquet files under ``path``, without schema inference."""
    return spark.read.schema(to_ddl(columns)).parquet(path).select(*columns)


def stream_files(
    spark: SparkSession, path: str, columns: Columns, **options: str
) -> DataFrame:
    """Stream the Parquet files under ``path``, oldest first.

    A micro-batch includes all available files unless ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` is set.
    """
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so convert a single file's path to a glob.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return (
        spark.readStream.schema(to_ddl(columns))
        .options(**options)
        .parquet(path)
        .select(*columns)
    )


def filter_by_topics(messages: DataFrame, *tables: TableSpec) -> DataFrame:
    """Filter messages to the given tables' topics, or return all messages if no table is given."""
    return (
        messages.filter(col("topic").isin([table.topic for table in tables]))
        if tables
        else messages
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed API responses, including duplicates."""
    return read_files(spark, table_path(data_dir, RESPONSES), RESPONSE_COLUMNS)


def stream_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses as their files land, checkpointing after every ``BATCH_BYTES`` of a backlog."""
    return stream_files(
        spark,
        table_path(data_dir, RESPONSES),
        RESPONSE_COLUMNS,
        maxBytesPerTrigger=str(BATCH_BYTES),
    )


def read_messages(spark: SparkSession, data_dir: str, *tables: TableSpec) -> DataFrame:
    """Read archived messages, including redeliveries, for the tables' topics (all topics by default)."""
    return filter_by_topics(
        read_files(spark, table_path(data_dir, MESSAGES), MESSAGE_COLUMNS), *tables
    )


def stream_messages(
    spark: SparkSession, data_dir: str, *tables: TableSpec, in_order: bool = False
) -> DataFrame:
    """Stream archived messages, checkpointing after every ``BATCH_BYTES`` of a backlog.

    File order may differ from message arrival order. For queries that depend on arrival order,
    set ``in_order`` to read all available files in a single micro-batch.
    """
    rate_limit = {} if in_order else {"maxBytesPerTrigger": str(BATCH_BYTES)}
    return filter_by_topics(
        stream_files(
            spark, table_path(data_dir, MESSAGES), MESSAGE_COLUMNS, **rate_limit
        ),
        *tables,
    )


def read_store(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read a store table."""
    return read_files(spark, table_path(data_dir, table.name), table.stored)


def read_mirror(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read the rows previously replicated to a table's mirror."""
    return read_files(spark, table_path(data_dir, f"mirror_{table.name}"), table.stored)
