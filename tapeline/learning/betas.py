"""Estimate each symbol's market beta."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tapeline.operators.joins import join_summary


def fit_market_betas(returns: DataFrame, min_observations: int = 24) -> DataFrame:
    """Fit ``return = alpha + beta * market`` for each symbol by least squares, in one aggregation.

    The market return is the equal-weighted mean of all symbols' returns at each time. A symbol is excluded
    if it has too few observations or the market return is constant across them.
    """
    market_returns = returns.groupBy("open_time").agg(avg("log_return").alias("market"))
    symbol_return = col("log_return")
    market_return = col("market")
    fits = (
        join_summary(returns, market_returns, ["open_time"])
        .groupBy("symbol")
        .agg(
            count("*").alias("observations"),
            regr_intercept(symbol_return, market_return).alias("alpha"),
            regr_slope(symbol_return, market_return).alias("beta"),
            when(
                F.min(symbol_return) < F.max(symbol_return),
                regr_r2(symbol_return, market_return),
            ).alias("r_squared"),
            (F.min(market_return) < F.max(market_return)).alias("market_moves"),
        )
    )
    return fits.filter(
        col("market_moves") & (col("observations") >= min_observations)
    ).drop("market_moves")
