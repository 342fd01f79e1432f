"""Skew-resistant joins that stay parallel when a hot key holds a large share of the rows."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from tapeline.catalog import TABLES, TableSpec
from tapeline.operators.blocks import SALT_BUCKETS, hash_salt, with_balanced_blocks
from tapeline.operators.sequences import MAX, RunningAggregate, with_running_aggregates


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_per_table(
    build_df: Callable[[TableSpec], DataFrame], tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Union the result of ``build_df`` for each table, with ``table_name`` as the first column."""
    return union_all(
        [
            build_df(table).select(lit(table.name).alias("table_name"), "*")
            for table in tables
        ]
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregate that has one row per key.

    Adaptive query execution broadcasts the summary if it is small and otherwise splits hot keys
    across tasks. Skew join handling requires both sides to come directly from a shuffle, which an
    aggregate on the join keys does not, since the join reuses its partitioning. Adding a hash of
    the keys to the join condition forces that shuffle on the summary.
    """
    key_hash = xxhash64(*keys)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(summary.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_column: str,
    output_column: str,
) -> DataFrame:
    """Add struct ``output_column``: the key's latest ``right`` row at or before the integer ``time_column``, or null.

    Ties on time go to the greatest ``right`` row, comparing the other columns from left to right.
    Both inputs are sorted into one timeline, with hot keys split into blocks, so each ``left`` row
    matches at most one ``right`` row. Both are scanned several times and should be tables or cached.
    """
    join_columns = [*keys, time_column]
    right_struct = struct(
        time_column, *[column for column in right.columns if column not in join_columns]
    )
    timeline = union_all(
        [
            right.dropna(subset=join_columns).select(
                *join_columns, right_struct.alias("_fact")
            ),
            left,
        ]
    )
    is_left_row = col("_fact").isNull()
    right_first_salt = hash_salt(*timeline.columns) + when(
        is_left_row, SALT_BUCKETS
    ).otherwise(0)
    blocked = with_balanced_blocks(timeline, keys, time_column, right_first_salt)
    forward_filled = with_running_aggregates(
        blocked,
        keys,
        time_column,
        col("block"),
        **{output_column: RunningAggregate(MAX, col("_fact"))}
    )
    return forward_filled.filter(is_left_row).select(*left.columns, output_column)
