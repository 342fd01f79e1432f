"""Range partitioning of hot keys by time into blocks of similar row counts, for any time distribution.

Hot keys and range boundaries are estimated from a sample. This only affects how work is distributed,
never the results.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    pmod,
    shiftleft,
    when,
    xxhash64,
    zeroifnull,
)

# Rows sharing a hot timestamp are salted into this many buckets, unless the caller supplies an ordering.
SALT_BUCKETS = 256

SAMPLED_SHARE = 0.01

_BLOCKS_PER_PARTITION = 8
_MAX_BLOCKS = 1 << 14
_SALT_BITS = 46
_MAX_EXACT_DOUBLE_INT = 2**53


def hash_salt(*columns: str) -> Column:
    """Return a hash-based salt for rows whose order within a timestamp does not matter."""
    return pmod(xxhash64(*columns), lit(SALT_BUCKETS))


def with_balanced_blocks(
    df: DataFrame, keys: Sequence[str], time_col: str, lane: Column, at_least: int = 1
) -> DataFrame:
    """Add ``stretch`` (time range) and ``block`` ids, non-decreasing in the integer ``time_col``, nulls first.

    Only keys with more rows than one block are split. All other keys get a null ``block``.
    The block size is a fraction of a shuffle partition, or 1 / ``at_least`` of the rows if that is smaller.

    Most time ranges map to one block. A timestamp that would fill a block by itself gets its own
    range and is flagged ``crowded``, as is the null timestamp. Its rows are spread over consecutive
    blocks ordered by the salt ``lane``, an integer of up to 45 bits.

    This runs Spark actions on ``df``, so it should be a table or cached.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = min(max(n_partitions * _BLOCKS_PER_PARTITION, at_least), _MAX_BLOCKS)
    keyed_df = df.withColumn("_key", xxhash64(*keys))
    sample_df = keyed_df.select("_key", time_col).sample(SAMPLED_SHARE, seed=0)
    is_hot_key = _is_in("_key", _find_hot_keys(sample_df, n_blocks))
    splits, hot_timestamps = _find_range_boundaries(
        sample_df.filter(is_hot_key), time_col, n_blocks
    )

    range_id = when(is_hot_key, zeroifnull(col("stretch").cast("bigint") + 1))
    needs_salt = is_hot_key & (
        col(time_col).isNull() | _is_in(time_col, hot_timestamps)
    )
    return (
        Bucketizer(splits=splits, inputCol=time_col, outputCol="stretch")
        .transform(keyed_df)
        .withColumns({"stretch": range_id, "crowded": needs_salt})
        .withColumn(
            "block",
            shiftleft("stretch", _SALT_BITS) + when(col("crowded"), lane).otherwise(0),
        )
        .drop("_key")
    )


def _find_hot_keys(sample_df: DataFrame, n_blocks: int) -> list[int]:
    """Return the keys with more than 1 / ``n_blocks`` of the rows. There are always fewer than ``n_blocks``."""
    counts = dict(
        sample_df.rollup("_key").count().orderBy(desc("count")).take(n_blocks)
    )
    total = counts.pop(None, 0)
    return [key for key, count in counts.items() if count * n_blocks > total]


def _find_range_boundaries(
    sample_df: DataFrame, time_col: str, n_blocks: int
) -> tuple[list[float], list[int]]:
    """Return the split points of the time ranges, and the hot timestamps among them."""
    quantiles = Counter(
        sample_df.approxQuantile(
            time_col, [i / n_blocks for i in range(1, n_blocks)], 0.25 / n_blocks
        )
    )
    hot_timestamps = [
        int(split)
        for split, count in quantiles.items()
        if count > 1 and abs(split) < _MAX_EXACT_DOUBLE_INT
    ]
    return (
        sorted(
            {
                -math.inf,
                0.0,
                math.inf,
                *quantiles,
                *[timestamp + 1.0 for timestamp in hot_timestamps],
            }
        ),
        hot_timestamps,
    )


def _is_in(column: str, values: Sequence[int]) -> Column:
    # A SQL string sends thousands of values to the JVM in one call; isin would make one call per value.
    return expr(
        f"`{column}` IN ({', '.join(f'{value}L' for value in values)})"
        if values
        else "false"
    )
