"""Backtests of trading strategies on historical candles."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, last, lit, when, zeroifnull

from tapeline.functions.epochs import HALF_HOUR
from tapeline.functions.numbers import floor_div, log_ratio
from tapeline.operators.candles import lookback_window


def with_breakout_trades(candles: DataFrame, period: int, fee: float) -> DataFrame:
    """Backtest a breakout strategy, adding the ``position``, ``equity`` and ``peak_share`` after each candle.

    Buys when the close is above the highest high of the preceding ``period`` and sells when it is below the
    lowest low. Each trade costs the fraction ``fee`` of equity, which starts at 1 and accumulates in log space.

    A symbol has 48 ``candles`` a day regardless of polling frequency, so its history fits in one window partition.
    """
    if period < HALF_HOUR or not 0 <= fee < 1:
        raise ValueError(
            "the period must be half an hour or more, and the fee at least 0 and below 1"
        )
    symbol_window = Window.partitionBy("symbol").orderBy("_half_hour")
    cumulative_window = symbol_window.rowsBetween(Window.unboundedPreceding, 0)
    breakout_window = lookback_window(symbol_window, period, HALF_HOUR)
    close = col("close_price")
    position = col("position")
    prev_position = lag("position", default=0).over(symbol_window)
    signal = when(close > F.max("high_price").over(breakout_window), 1).when(
        close < F.min("low_price").over(breakout_window), 0
    )
    log_return = when(
        prev_position == 1, log_ratio(close, lag(close).over(symbol_window))
    ).otherwise(0.0)
    return (
        candles.withColumn("_half_hour", floor_div(col("open_time"), HALF_HOUR))
        .withColumn("_signal", signal)
        .withColumn(
            "position",
            zeroifnull(last("_signal", ignorenulls=True).over(cumulative_window)),
        )
        .withColumn(
            "_growth", log_return + F.abs(position - prev_position) * math.log1p(-fee)
        )
        .withColumn("_grown", F.sum("_growth").over(cumulative_window))
        .withColumn(
            "_peak", greatest(lit(0.0), F.max("_grown").over(cumulative_window))
        )
        .selectExpr(
            *candles.columns,
            "position",
            "exp(_grown) AS equity",
            "exp(_grown - _peak) AS peak_share"
        )
    )
