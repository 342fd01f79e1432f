"""Shared utilities for supervised models: a time-based train/test split and linear scoring with column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from tapeline.operators.quantiles import exact_quantile

TRAINING_SHARE = Fraction(4, 5)


def split_by_time(
    examples: DataFrame, time_col: str, train_fraction: Fraction = TRAINING_SHARE
) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test) at the ``train_fraction`` quantile of ``time_col``. Rows at the cutoff go to train."""
    cutoff = lit(exact_quantile(examples, time_col, train_fraction))
    return examples.filter(col(time_col) <= cutoff), examples.filter(
        col(time_col) > cutoff
    )


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of each row's features."""
        return sum(
            (weight * col(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )


def fit_linear(
    estimator: Estimator,
    examples: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
) -> LinearModel:
    """Fit a Spark ML linear estimator. If ``examples`` is empty, return a model that always scores 0."""
    if examples.isEmpty():
        return LinearModel(0.0, {})
    model = estimator.fit(
        examples.select(
            array_to_vector(array(*feature_cols)).alias("features"),
            label.alias("label"),
        )
    )
    return LinearModel(
        model.intercept,
        dict(zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)),
    )
