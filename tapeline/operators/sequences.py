"""Ordered window operations for skewed keys that are too large for one task.

A window partitioned by symbol or row id sends all rows of a key to one task. These operators split
each key's rows into ordered blocks, process the blocks in parallel, and carry only one or two rows
per block across block boundaries. ``block`` is any expression that is non-decreasing in the sort
order, or null for all rows of a key that is small enough not to split. It affects only the
partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    try_subtract,
    when,
)

from tapeline.functions.numbers import floor_div

# Sequence numbers are distinct, so the block width is also an upper bound on its row count.
SERIAL_BLOCK_SIZE = 1 << 18


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    value_cols: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with the ``value_cols`` of the key's preceding row, or null for its first row.

    ``order_col`` must be unique within a key. Only rows matching the ``keep`` predicate, which may
    reference ``previous``, are returned; most others are dropped before the second shuffle.
    """
    keep = lit(True) if keep is None else keep
    lagged_values = lag(struct(*value_cols))
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    is_boundary = col("_block").isNotNull() & (col("previous").isNull() | col("_last"))
    lagged_df = (
        rows.withColumn("_block", block)
        .withColumns(
            {
                "previous": lagged_values.over(block_window),
                "_last": lead("_block").over(block_window).isNull(),
            }
        )
        .filter(is_boundary | keep)
        .withColumn("_inner_block", when(~is_boundary, col("_block")))
    )
    # The first and last rows of all blocks share the null partition, where each block's first row
    # follows the last row of the previous block.
    boundary_window = Window.partitionBy(*keys, "_inner_block").orderBy(order_col)
    return (
        lagged_df.withColumn(
            "previous", coalesce("previous", lagged_values.over(boundary_window))
        )
        .filter(keep)
        .drop("_block", "_last", "_inner_block")
    )


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be re-aggregated or combined pairwise."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)
SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate (``fold``) of ``value``, starting at a key's first row, or its last if ``backward``.

    If ``inclusive``, the frame includes the current row and any ties. Otherwise the ordering column
    must be unique within a key.
    """

    fold: MergeableAggregate
    value: Column
    inclusive: bool = True
    backward: bool = False

    def over(self, keys: Sequence[str], order_col: str) -> Column:
        """Return the aggregate as a plain window function, for keys known to have few rows."""
        # Spark updates an unbounded-preceding frame in constant time but recomputes an unbounded-following
        # frame for every row, so a backward aggregate reverses the sort order instead of the frame.
        window = Window.partitionBy(*keys).orderBy(
            desc(order_col) if self.backward else asc(order_col)
        )
        if self.inclusive:
            return self.fold.aggregate(self.value).over(
                window.rangeBetween(Window.unboundedPreceding, 0)
            )
        return self.fold.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's full history. Keys must not be null.

    ``rows`` is scanned twice: once for the block totals and once for the rows within each block.
    """
    block_keys = [*keys, "_block"]
    blocked_df = rows.withColumn("_block", block)
    blocks = blocked_df.filter(col("_block").isNotNull()).groupBy(*block_keys)
    block_totals = blocks.agg(
        *[spec.fold.aggregate(spec.value).alias(name) for name, spec in columns.items()]
    )
    carry_cols = {
        f"_carried_{name}": replace(spec, value=col(name), inclusive=False).over(
            keys, "_block"
        )
        for name, spec in columns.items()
    }
    carry_df = (
        block_totals.withColumns(carry_cols)
        .select(*block_keys, *carry_cols)
        .dropna(how="all", subset=list(carry_cols))
    )
    # Repartition first to keep the aggregates' inputs, which are derived columns, out of the shuffle.
    partial_df = blocked_df.repartition(*block_keys).withColumns(
        {name: spec.over(block_keys, order_col) for name, spec in columns.items()}
    )
    return partial_df.join(carry_df, block_keys, "left").select(
        *rows.columns,
        *[
            spec.fold.combine(col(f"_carried_{name}"), col(name)).alias(name)
            for name, spec in columns.items()
        ],
    )


def find_gaps(
    rows: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    time_col: str,
    block: int = SERIAL_BLOCK_SIZE,
) -> DataFrame:
    """Return the missing ``sequence_col`` ranges per key, with the ``time_col`` before and after each gap.

    Sequence numbers in ``rows`` must be unique within a key.
    """
    current = col(sequence_col)
    previous = col(f"previous.{sequence_col}")
    gaps = with_previous(
        rows,
        keys,
        sequence_col,
        floor_div(current, block),
        [sequence_col, time_col],
        keep=current > previous + 1,
    )
    return gaps.select(
        *keys,
        (previous + 1).alias("first_missing"),
        (current - 1).alias("last_missing"),
        try_subtract(current - 1, previous).alias("missing"),
        col(f"previous.{time_col}").alias("time_before"),
        col(time_col).alias("time_after"),
    )


def sessionize(
    rows: DataFrame, keys: Sequence[str], time_col: str, max_gap: int
) -> DataFrame:
    """Group each key's distinct integer timestamps into sessions, splitting at gaps larger than ``max_gap``.

    Returns the keys with ``started``, ``ended``, ``events`` and ``pause``, the time since the
    previous session. A block of width ``max_gap`` cannot contain a session break, so each block
    is pre-aggregated to one row before the per-key window.
    """
    block_stats = rows.groupBy(
        *keys, floor_div(col(time_col), max_gap).alias("_block")
    ).agg(
        F.min(time_col).alias("started"),
        F.max(time_col).alias("ended"),
        count_distinct(time_col).alias("events"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_block")
    gap = try_subtract("started", lag("ended").over(key_window))
    return (
        block_stats.withColumn("pause", when(gap > max_gap, gap))
        .withColumn("_session", count("pause").over(key_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("events").alias("events"),
            F.max("pause").alias("pause"),
        )
        .drop("_session")
    )
