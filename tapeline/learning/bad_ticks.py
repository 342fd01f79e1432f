"""Detect trades and polled prices that are likely feed errors.

The exchange's candles give the expected price band. The model estimates each market's typical
30-minute range from its candles and scores a tick by its distance outside the band, in multiples of
that range. The estimate is a median, which is robust to bad candles, so no labels are needed.
A ``market`` is a normalized symbol.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    ln,
    percentile_approx,
    sqrt,
    try_subtract,
    when,
)

from tapeline.catalog import TableSpec
from tapeline.functions.epochs import HALF_HOUR, from_micros, period_start
from tapeline.functions.numbers import positive_or_null
from tapeline.operators.joins import as_of_join, join_summary
from tapeline.operators.quality import (
    MIN_EPOCH_MICROS,
    numeric_column,
    normalize_symbol,
)
from tapeline.workspace import materialize

TOLERANCE = 4.0

# Lower bound on the range, so that a one-tick move in a pegged price is not flagged.
_MIN_RANGE = 1e-3

# Markets with fewer traded candles than this fall back to the cross-market median range.
_MIN_CANDLES = 12

_CANDLE_KEY = ["market", "open_time"]


def to_ticks(df: DataFrame, table: TableSpec) -> DataFrame:
    """Project a store table to the tick schema: id, symbol, time and price."""
    price = numeric_column(table, table.price).alias("price")
    return df.select("id", "symbol", col(table.event_time).alias("time"), price)


def compute_median_ranges(candles: DataFrame) -> DataFrame:
    """Compute ``usual_range`` per market: the median of ln(high / low) over candles with positive volume."""
    log_range = when(col("volume") > 0, ln(col("high_price") / col("low_price")))
    market_ranges = candles.groupBy(normalize_symbol().alias("market")).agg(
        when(
            count(log_range) >= _MIN_CANDLES, percentile_approx(log_range, 0.5, 1000)
        ).alias("usual_range")
    )
    global_median = market_ranges.agg(percentile_approx("usual_range", 0.5)).scalar()
    return market_ranges.withColumn(
        "usual_range", greatest(coalesce("usual_range", global_median), lit(_MIN_RANGE))
    )


def _build_price_bands(
    time_buckets: DataFrame, candles: DataFrame, median_ranges: DataFrame
) -> DataFrame:
    """Return the candle's ``low`` and ``high`` and the scoring scale ``unit`` per market and 30-minute bucket.

    Buckets without a candle fall back to the most recent earlier one. ``unit`` then grows with the
    square root of that candle's age, as in a random walk.
    """
    ranges = candles.select(
        normalize_symbol().alias("market"), "open_time", "high_price", "low_price"
    )
    age = try_subtract("open_time", "candle.open_time") / HALF_HOUR
    return join_summary(
        as_of_join(time_buckets, ranges, ["market"], "open_time", "candle"),
        median_ranges,
        ["market"],
    ).select(
        *_CANDLE_KEY,
        col("candle.low_price").alias("low"),
        col("candle.high_price").alias("high"),
        (col("usual_range") * sqrt(1 + age)).alias("unit"),
    )


def flag_ticks(
    ticks: DataFrame,
    candles: DataFrame,
    median_ranges: DataFrame,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return anomalous ticks with an ``expected_price`` (the candle midpoint), a ``score`` and a ``reason``.

    ``reason`` is 'bad_price' if there is no positive price, 'bad_time' if the time is in the wrong unit, or
    'outlier' if the score (the distance outside the candle, in median ranges) exceeds ``tolerance``.
    """
    bucketed_ticks = ticks.withColumns(
        {
            "market": normalize_symbol(),
            "open_time": period_start(col("time"), HALF_HOUR),
        }
    )
    bands = _build_price_bands(
        materialize(bucketed_ticks.select(*_CANDLE_KEY).dropna().distinct()),
        candles,
        median_ranges,
    )
    price = positive_or_null(col("price"))
    low = col("low")
    high = col("high")
    expected_price = ((low + high) / 2).alias("expected_price")
    score = ln(greatest(price / high, low / price)) / col("unit")
    reason = (
        when(price.isNull(), "bad_price")
        .when(col("time") < MIN_EPOCH_MICROS, "bad_time")
        .when(score > tolerance, "outlier")
    )
    return (
        join_summary(bucketed_ticks, bands, _CANDLE_KEY, "left")
        .select(
            *ticks.columns, expected_price, score.alias("score"), reason.alias("reason")
        )
        .filter(col("reason").isNotNull())
        .withColumn("time", from_micros("time"))
    )
