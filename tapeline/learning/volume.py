"""Volume forecasting for the next half hour.

A single ridge regression is trained across all symbols. Log volumes are centred on each symbol's
trailing one-day mean, so that high- and low-volume symbols are comparable.
"""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    greatest,
    lit,
    log1p,
    pmod,
    sin,
    sqrt,
    when,
    zeroifnull,
)

from tapeline.functions.epochs import DAY, HALF_HOUR, HOUR
from tapeline.learning.linear import LinearModel, fit_linear
from tapeline.operators.candles import (
    lag_half_hour,
    apply_with_lookback,
    lookback_window,
)

FEATURES = (
    "last",
    "last_hour",
    "last_3_hours",
    "halted",
    "day_sin",
    "day_cos",
    "half_day_sin",
    "half_day_cos",
)


def build_volume_examples(candles: DataFrame) -> DataFrame:
    """Build one example per candle that directly follows another, with features from earlier candles only.

    ``actual`` is the candle's ln(1 + volume), ``baseline`` is the previous candle's value, and ``level``
    is the trailing one-day mean over candles with positive volume.
    """
    actual = col("actual")
    baseline = col("baseline")
    level = col("level")
    day_angle = pmod("open_time", lit(DAY)) * (2 * math.pi / DAY)

    def add_window_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        def rolling_nonzero_mean(lookback: int) -> Column:
            return avg(when(actual > 0, actual)).over(
                lookback_window(window, lookback, HALF_HOUR)
            )

        return df.withColumns(
            {
                "baseline": lag_half_hour(actual, window),
                "level": coalesce(rolling_nonzero_mean(DAY), lit(0.0)),
                "last_hour": rolling_nonzero_mean(HOUR),
                "last_3_hours": rolling_nonzero_mean(3 * HOUR),
            }
        )

    history = apply_with_lookback(
        candles.select("symbol", "open_time", log1p("volume").alias("actual")),
        DAY,
        add_window_features,
    )
    features = {
        "last": baseline - level,
        "last_hour": zeroifnull(col("last_hour") - level),
        "last_3_hours": zeroifnull(col("last_3_hours") - level),
        "halted": when(baseline == 0, level).otherwise(0.0),
        "day_sin": sin(day_angle),
        "day_cos": cos(day_angle),
        "half_day_sin": sin(2 * day_angle),
        "half_day_cos": cos(2 * day_angle),
    }
    return history.filter(baseline.isNotNull()).withColumns(features).drop("block")


def fit_volume_model(examples: DataFrame) -> LinearModel:
    """Fit a ridge regression that predicts the deviation of log volume from the symbol's trailing mean."""
    ridge = LinearRegression(solver="normal", regParam=1e-4)
    return fit_linear(ridge, examples, FEATURES, col("actual") - col("level"))


def with_forecast(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``predicted`` column with the forecast of ``actual``."""
    return examples.withColumn(
        "predicted", greatest(col("level") + model.score(), lit(0.0))
    )


def evaluate_forecast(predictions: DataFrame) -> dict[str, float | None]:
    """Return the example count and the RMSE of the model and the baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("actual")) ** 2))

    metrics = predictions.agg(
        count("*").alias("examples"),
        rmse("predicted").alias("model_rmse"),
        rmse("baseline").alias("baseline_rmse"),
    )
    return metrics.first().asDict()
