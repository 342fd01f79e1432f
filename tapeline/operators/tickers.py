"""Compute the rolling ticker at every trade, with constant work per trade.

A sliding window frame would re-aggregate its rows for every trade, in one task per symbol. Instead,
time is split into periods of the window's length, so every window is the tail of one period plus the
head of the next, both bounded by the same phase (offset within the period)::

    period 1                period 2
    |---------[== tail =====|== head ==]------------|
              ^ phase                  ^ phase: the trade

Each trade therefore produces two entries: one in the head of its own period, which is aggregated
forwards, and one in the tail used by the next period, which is aggregated backwards.

To handle skew, a hot symbol's phases are split into blocks. Trades are aggregated within their block,
and per-block summaries are aggregated the same way to cover the window between its two boundary blocks.

More trades produce more blocks and tasks rather than larger ones, regardless of the shuffle partition setting.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from tapeline.functions.epochs import DAY, from_micros
from tapeline.functions.numbers import floor_div
from tapeline.operators.blocks import hash_salt, with_balanced_blocks
from tapeline.operators.joins import union_all
from tapeline.operators.sequences import RunningAggregate
from tapeline.operators.trades import (
    SUMMARY_AGGREGATES,
    single_trade_summary,
    summarize_trades,
    ticker_metrics,
)

# The forward and backward sorts together use about 1 KB for each trade in a task.
TRADES_PER_TASK = 1 << 17

# Entry roles. A reader has a position in the sort order but does not contribute to the aggregates.
_HEAD, _READER, _TAIL = 1, 0, -1

_CELL_KEYS = ("symbol", "block", "period")


def compute_rolling_ticker(trades: DataFrame, window_size: int = DAY) -> DataFrame:
    """For each trade, compute its symbol's ticker over the trailing ``window_size`` ending at the trade's time.

    ``trades`` is scanned several times and should be a table or cached.
    """
    num_partitions = max(
        trades.sparkSession.sparkContext.defaultParallelism,
        math.ceil(trades.count() / TRADES_PER_TASK),
    )
    phased_df = trades.withColumns(
        {
            "period": floor_div(col("time"), window_size),
            "phase": pmod("time", lit(window_size)),
        }
    )
    blocked_df = with_balanced_blocks(
        phased_df, ["symbol"], "phase", hash_salt("trade_id"), at_least=num_partitions
    )
    covered_summaries = _summarize_covered_blocks(
        blocked_df.filter(col("block").isNotNull()), num_partitions
    )
    return _with_window_summaries(blocked_df, covered_summaries, num_partitions).select(
        "symbol",
        "trade_id",
        from_micros(try_subtract("time", lit(window_size))).alias("open_time"),
        from_micros("time").alias("close_time"),
        *ticker_metrics(),
    )


def _with_window_summaries(
    trades: DataFrame, covered_summaries: DataFrame, num_partitions: int
) -> DataFrame:
    """Add the rolling window summary to each trade.

    Each block's row from ``covered_summaries`` is inserted as a head entry that sorts first. It already
    includes the trades at a hot timestamp (``crowded``), so those trades are only readers.
    """
    is_trade = col("between").isNull()
    roles = (
        when(~is_trade, lit([_HEAD]))
        .when(col("crowded"), lit([_READER]))
        .otherwise(lit([_HEAD, _TAIL]))
    )
    partials = {
        name: when(is_trade, trade_value).otherwise(col(f"between.{name}"))
        for name, trade_value in single_trade_summary().items()
    }
    # Both entries of a trade belong to the same block, so shuffle it once and explode afterwards.
    partitioned_df = union_all(
        [trades, covered_summaries.withColumn("phase", lit(-1))]
    ).repartition(num_partitions, "symbol", "block")
    return _accumulate_summaries(
        _enter(partitioned_df, roles), _CELL_KEYS, "phase", partials
    ).filter(is_trade)


def _summarize_covered_blocks(trades: DataFrame, num_partitions: int) -> DataFrame:
    """For each non-empty block, summarize the blocks fully covered by all of its trades' windows."""
    block_summaries = trades.groupBy(*_CELL_KEYS, "stretch", "crowded").agg(
        *summarize_trades()
    )
    # Unless crowded, a block's head sorts just after its reader and its tail just before, outside the reader's frames.
    sort_key = 3 * col("stretch") + when(col("crowded"), 0).otherwise(col("role"))
    entries = _enter(block_summaries, lit([_HEAD, _READER, _TAIL])).withColumn(
        "place", sort_key
    )
    keys = ["symbol", "period"]
    running_summaries = _accumulate_summaries(
        entries.repartition(num_partitions, *keys),
        keys,
        "place",
        {name: col(name) for name in SUMMARY_AGGREGATES},
    )
    return running_summaries.filter(col("role") == _READER).select(
        *_CELL_KEYS, struct(*SUMMARY_AGGREGATES).alias("between")
    )


def _enter(df: DataFrame, roles: Column) -> DataFrame:
    entries = df.withColumn("role", explode(roles))
    return entries.withColumn(
        "period", col("period") + (col("role") == _TAIL).cast("bigint")
    )


def _accumulate_summaries(
    entries: DataFrame,
    keys: Sequence[str],
    order_col: str,
    partials: Mapping[str, Column],
) -> DataFrame:
    """For each head and reader entry, aggregate the heads at or before it and the tails at or after it."""

    def build_running_aggregate(role: int, name: str) -> Column:
        role_value = when(col("role") == role, partials[name])
        return RunningAggregate(
            SUMMARY_AGGREGATES[name], role_value, backward=role == _TAIL
        ).over(["_hash", *keys], order_col)

    combined_cols = {
        name: aggregate.combine(
            build_running_aggregate(_HEAD, name), col(f"tail_{name}")
        )
        for name, aggregate in SUMMARY_AGGREGATES.items()
    }
    # Spark compares full rows only when the first sort column ties; leading with a hash makes that rare.
    return (
        entries.withColumn("_hash", xxhash64(*keys))
        .withColumns(
            {
                f"tail_{name}": build_running_aggregate(_TAIL, name)
                for name in SUMMARY_AGGREGATES
            }
        )
        .filter(col("role") != _TAIL)
        .withColumns(combined_cols)
    )
