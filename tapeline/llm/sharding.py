"""Partition a corpus into size-bounded shards using extendible hashing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lpad,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tapeline.llm.columns import qualified_columns, text_or_empty
from tapeline.llm.directory import assign_buckets
from tapeline.llm.staging import shuffle_cleanup
from tapeline.workspace import Folder

SHARD_BYTES = 16 << 20

_ID_BYTES = 8
_ADDED_COLUMNS = ("n_bytes", "hash_prefix", "shard_id")


def _row_bytes() -> Column:
    return octet_length(text_or_empty()).cast("bigint") + _ID_BYTES


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes``, ``shard_id`` and ``hash_prefix`` (the bit string shared by a shard's rows) to each row.

    Rows are hashed by id and text, so every shard is a representative mix of all sources. As the corpus
    grows, only overflowing shards are split; all other rows keep their prefix. Shard ids start at 0.

    A row's size is its UTF-8 text length plus 8 bytes for the id. A shard holds at most ``max_bytes``,
    except that an oversized row gets its own shard. Rows with the same id and text are co-located where
    they fit, and overflow into additional shards with the same prefix. Null ids and texts are hashed like
    any other value. Other columns are preserved unless their names collide with an added column.
    """
    docs = docs.select(qualified_columns(docs, but=_ADDED_COLUMNS))
    bucketed = assign_buckets(
        docs,
        shiftrightunsigned(xxhash64("doc_id", "text"), 1),
        63,
        _row_bytes(),
        max_bytes,
    )
    prefix = lpad(F.bin("prefix"), col("depth"), "0").alias("hash_prefix")
    sharded = bucketed.select("row.*", prefix, col("number").alias("shard_id"))
    return sharded.select(
        *qualified_columns(sharded, but=_ADDED_COLUMNS),
        _row_bytes().alias("n_bytes"),
        "hash_prefix",
        "shard_id"
    )


def write_shards(
    docs: DataFrame, output_dir: Folder, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard from ``assign_shards`` and return the written rows.

    Files go to ``shards/shard_id=N`` under ``output_dir``, which must not already contain shards. The ``manifest``
    table is written last, with each shard's prefix, row count, size in bytes and a checksum of its ids and texts.
    """
    spark = docs.sparkSession
    sharded = assign_shards(docs, max_bytes)
    path = (output_dir / "shards").path
    with shuffle_cleanup(spark):
        sorted_docs = sharded.repartition("shard_id").sortWithinPartitions(
            "shard_id", "doc_id"
        )
        sorted_docs.write.parquet(path, partitionBy="shard_id")
    written = spark.read.schema(sharded.schema).parquet(path)
    written.groupBy("shard_id", "hash_prefix").agg(
        count("*").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum(F.hash("doc_id", "text")).alias("checksum"),
    ).write.parquet((output_dir / "manifest").path)
    return written
