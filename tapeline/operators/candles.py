"""Time series transformations for half-hour candles. ``open_time`` is in epoch microseconds throughout."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    stddev_samp,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from tapeline.catalog import KLINES
from tapeline.functions.epochs import DAY, HALF_HOUR, period_start, utc_date
from tapeline.functions.numbers import (
    floor_div,
    is_positive,
    log_ratio,
    positive_or_null,
)
from tapeline.operators.joins import join_summary, union_all
from tapeline.operators.quality import MIN_EPOCH_MICROS
from tapeline.operators.ranking import latest_by, top_n
from tapeline.operators.sequences import find_gaps

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

# Each symbol's series is partitioned into blocks of this duration (672 candles).
SERIES_BLOCK = 14 * DAY


def get_valid_candles(raw_candles: DataFrame) -> DataFrame:
    """Return consistent candles aligned to the half hour, deduplicated to the most recently loaded row."""
    low = col("low_price")
    high = col("high_price")
    volume = col("volume")
    is_valid = (
        col("symbol").isNotNull()
        & (col("open_time") % HALF_HOUR == 0)
        & (volume >= 0)
        & (volume < math.inf)
        & is_positive(low)
        & is_positive(high)
        & col("open_price").between(low, high)
        & col("close_price").between(low, high)
    )
    return latest_by(
        raw_candles.filter(is_valid).select(*KLINES.row), KLINES.natural_key, "id"
    ).drop("id")


def apply_with_lookback(
    candles: DataFrame,
    lookback: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    block_duration: int = SERIES_BLOCK,
) -> DataFrame:
    """Apply ``transform(candles, series)``, whose window functions look at most ``lookback`` into the past.

    ``series`` is a time-ordered window partitioned by symbol and block, so no task processes a full history.
    Candles within ``lookback`` of a block's end are replicated into the next block and dropped from it afterwards.
    """
    if lookback > block_duration:
        raise ValueError("a block must be at least as long as the look back")
    block_id = floor_div(col("open_time"), block_duration)
    in_overlap = pmod("open_time", lit(block_duration)) >= block_duration - lookback
    replicated_df = candles.withColumn(
        "block", explode(sequence(block_id, block_id + in_overlap.cast("bigint")))
    )
    # Order by half-hour index rather than microseconds so the frame bounds cannot overflow.
    indexed_df = replicated_df.withColumn(
        "_half_hour", floor_div(col("open_time"), HALF_HOUR)
    )
    series = Window.partitionBy("symbol", "block").orderBy("_half_hour")
    return (
        transform(indexed_df, series)
        .filter(col("block") == block_id)
        .drop("_half_hour")
    )


def lookback_window(series: WindowSpec, max_lag: int, min_lag: int = 0) -> WindowSpec:
    """Return a range frame over the candles that opened ``min_lag`` to ``max_lag`` before the current one."""
    return series.rangeBetween(-(max_lag // HALF_HOUR), -min_lag // HALF_HOUR)


def lag_half_hour(value: Column | str, series: WindowSpec) -> Column:
    """Return ``value`` from the candle that opened exactly 30 minutes earlier, or null if there is none."""
    return when(
        col("open_time") - lag("open_time").over(series) == HALF_HOUR,
        lag(value).over(series),
    )


def _with_log_return(candles: DataFrame, series: WindowSpec) -> DataFrame:
    return candles.withColumn(
        "log_return",
        log_ratio(col("close_price"), lag_half_hour("close_price", series)),
    )


def compute_log_returns(candles: DataFrame) -> DataFrame:
    """Return the close-to-close ``log_return`` and ``block`` of every candle that directly follows another."""
    returns = apply_with_lookback(candles, HALF_HOUR, _with_log_return)
    return returns.filter(col("log_return").isNotNull()).select(
        "symbol", "block", "open_time", "log_return"
    )


def with_volatility(
    candles: DataFrame, window_duration: int = DAY, block_duration: int = SERIES_BLOCK
) -> DataFrame:
    """Add each candle's log return and the rolling count, mean close and volatility over ``window_duration``."""

    def with_rolling_stats(df: DataFrame, series: WindowSpec) -> DataFrame:
        rolling_window = lookback_window(series, window_duration - 1)
        return _with_log_return(df, series).withColumns(
            {
                "candles": count("*").over(rolling_window),
                "mean_close": avg("close_price").over(rolling_window),
                "volatility": stddev_samp("log_return").over(rolling_window),
            }
        )

    return apply_with_lookback(
        candles, window_duration + HALF_HOUR, with_rolling_stats, block_duration
    )


def _rollup_aggs() -> list[Column]:
    return [
        min_by("open_price", "open_time").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "open_time").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.sum("num_trades").alias("num_trades"),
        count("*").alias("candles"),
    ]


def roll_up(candles: DataFrame, intervals: Mapping[str, int]) -> DataFrame:
    """Resample candles to all named ``intervals`` in one aggregation. ``complete`` flags periods with no gaps."""
    periods = [
        struct(
            lit(name).alias("span"),
            period_start(col("open_time"), duration).alias("period_start"),
            lit(duration // HALF_HOUR).alias("_expected"),
        )
        for name, duration in intervals.items()
    ]
    return (
        candles.select("*", inline(array(*periods)))
        .groupBy("symbol", "span", "period_start", "_expected")
        .agg(*_rollup_aggs())
        .withColumn("complete", col("candles") == col("_expected"))
        .drop("_expected")
    )


def fill_gaps(
    candles: DataFrame, max_gap: int = 48, block_duration: int = SERIES_BLOCK
) -> DataFrame:
    """Forward-fill gaps of up to ``max_gap`` half hours with flat candles at the last close, flagged ``filled``."""
    lookback = (max_gap + 1) * HALF_HOUR
    open_time = col("open_time")

    def with_fill_columns(df: DataFrame, series: WindowSpec) -> DataFrame:
        prev_open_time = lag(open_time).over(series)
        first_slot = when(
            open_time - prev_open_time <= lookback, prev_open_time + HALF_HOUR
        ).otherwise(open_time)
        return df.withColumns(
            {"first_slot": first_slot, "last_close": lag("close_price").over(series)}
        )

    is_filled = col("slot") < open_time
    return (
        apply_with_lookback(candles, lookback, with_fill_columns, block_duration)
        .withColumn("slot", explode(sequence("first_slot", open_time, lit(HALF_HOUR))))
        .select(
            "symbol",
            col("slot").alias("open_time"),
            *[
                when(is_filled, col("last_close")).otherwise(col(name)).alias(name)
                for name in PRICE_COLUMNS
            ],
            when(is_filled, 0.0).otherwise(col("volume")).alias("volume"),
            is_filled.alias("filled"),
        )
    )


def find_missing_ranges(candles: DataFrame, max_per_request: int) -> DataFrame:
    """Return the gaps in each symbol's series, split into ranges of at most ``max_per_request`` ``candles``.

    Candles mistakenly timestamped in milliseconds are ignored.
    """
    valid_candles = candles.filter(col("open_time") >= MIN_EPOCH_MICROS)
    slots = valid_candles.withColumn("slot", floor_div(col("open_time"), HALF_HOUR))
    gaps = find_gaps(slots, ["symbol"], "slot", "open_time")
    first_slot = col("first")
    last_slot = least(col("first") + (max_per_request - 1), "last_missing")
    return gaps.withColumn(
        "first",
        explode(sequence("first_missing", "last_missing", lit(max_per_request))),
    ).select(
        "symbol",
        (first_slot * HALF_HOUR).alias("first_open_time"),
        (last_slot * HALF_HOUR).alias("last_open_time"),
        (last_slot - first_slot + 1).alias("candles"),
    )


def reconcile_tickers_with_candles(tickers: DataFrame, candles: DataFrame) -> DataFrame:
    """Enrich each 24-hour ticker with candle aggregates over the last 47 complete half hours before its close.

    These fall within the ticker's 24 hours for any close time. Adds the number of ``candles``, their
    ``candle_high``, ``candle_low`` and ``candle_volume``, and whether the ticker's range ``encloses`` theirs.
    A ticker with a null symbol or close time matches no candles.
    """
    join_keys = ["symbol", "open_time"]
    last_complete_slot = try_subtract(
        period_start(col("close_time"), HALF_HOUR), lit(HALF_HOUR)
    )
    aligned_tickers = tickers.withColumn("open_time", last_complete_slot)
    aggs = {
        "candles": count("volume"),
        "candle_high": F.max("high_price"),
        "candle_low": F.min("low_price"),
        "candle_volume": F.sum("volume"),
    }

    def with_rolling_stats(df: DataFrame, series: WindowSpec) -> DataFrame:
        rolling_window = lookback_window(series, DAY - 2 * HALF_HOUR)
        return df.withColumns(
            {name: agg.over(rolling_window) for name, agg in aggs.items()}
        )

    timeline = union_all(
        [
            candles,
            aligned_tickers.select(*join_keys)
            .dropna()
            .distinct()
            .withColumn("asked", lit(True)),
        ]
    )
    candle_stats = (
        apply_with_lookback(timeline, DAY, with_rolling_stats)
        .filter("asked")
        .select(*join_keys, *aggs)
    )
    high = positive_or_null(col("high_price"))
    low = positive_or_null(col("low_price"))
    encloses = (high >= col("candle_high")) & (low <= col("candle_low"))
    joined_df = join_summary(aligned_tickers, candle_stats, join_keys, "left").drop(
        "open_time"
    )
    return joined_df.withColumns(
        {"candles": zeroifnull("candles"), "encloses": encloses}
    )


def get_top_movers(candles: DataFrame, n_movers: int) -> DataFrame:
    """Return the top ``n_movers`` gainers and losers per UTC day, measured from first open to last close."""
    ratio = col("price_ratio")
    daily_changes = (
        candles.groupBy("symbol", period_start(col("open_time"), DAY).alias("day"))
        .agg(*_rollup_aggs())
        .withColumn("price_ratio", col("close_price") / col("open_price"))
        .filter(ratio != 1)
        .withColumn("direction", when(ratio > 1, "gainer").otherwise("loser"))
    )
    largest_move_first = [when(ratio > 1, -ratio).otherwise(ratio), col("symbol")]
    return top_n(
        daily_changes, ["day", "direction"], largest_move_first, n_movers, "place"
    ).select(
        utc_date("day").alias("trade_day"),
        "direction",
        "place",
        "symbol",
        "open_price",
        "close_price",
        "price_ratio",
    )
