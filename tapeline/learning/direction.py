"""Predict price direction from order book features using logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, exp, lit, ln, max_by, min_by, tanh, try_add

from tapeline.catalog import KLINES
from tapeline.functions.epochs import HALF_HOUR, period_start
from tapeline.functions.numbers import is_positive
from tapeline.learning.linear import LinearModel, fit_linear
from tapeline.operators.books import ASK, BID, on_side, aggregate_snapshot_quotes
from tapeline.operators.joins import join_summary
from tapeline.operators.ranking import latest_by

# All features are bounded to [-1, 1], so outlier prices or quantities cannot dominate the fit.
FEATURES = ("bid_share", "typical_size_tilt", "best_size_tilt", "tightness")


def build_book_examples(levels: DataFrame, klines: DataFrame) -> DataFrame:
    """Build one labeled example per two-sided snapshot that has a candle for the next 30-minute period.

    ``label`` is 1 if that candle closes above the snapshot's mid price. Features are computed from
    the snapshot only.
    """
    log_size = ln("quantity")
    snapshots = aggregate_snapshot_quotes(
        levels,
        tanh(avg(on_side(BID, log_size)) - avg(on_side(ASK, log_size))).alias(
            "typical_size_tilt"
        ),
        tanh(
            max_by(log_size, on_side(BID, "price"))
            - min_by(log_size, on_side(ASK, "price"))
        ).alias("best_size_tilt"),
    )
    two_sided_df = snapshots.filter(col("mid_price").isNotNull()).withColumns(
        {
            "tightness": tanh(1000 * (ln("best_bid") - ln("best_ask"))),
            "open_time": try_add(
                period_start(col("captured_at"), HALF_HOUR), lit(HALF_HOUR)
            ),
        }
    )
    closes = klines.filter(is_positive(col("close_price"))).select(
        *KLINES.natural_key, "id", "close_price"
    )
    return join_summary(
        two_sided_df, latest_by(closes, KLINES.natural_key, "id"), KLINES.natural_key
    ).select(
        "symbol",
        "update_id",
        "captured_at",
        (col("close_price") > col("mid_price")).cast("int").alias("label"),
        *FEATURES,
    )


def fit_direction_model(examples: DataFrame) -> LinearModel:
    """Fit a single lightly regularized logistic regression across all symbols."""
    estimator = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
    return fit_linear(estimator, examples, FEATURES, col("label"))


def with_probability(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add the ``probability`` that the next candle closes above the mid price."""
    return examples.withColumn("probability", 1 / (1 + exp(-model.score())))


def area_under_curve(predictions: DataFrame) -> float | None:
    """Return the area under the ROC curve, or None if ``predictions`` is empty."""
    return (
        None
        if predictions.isEmpty()
        else BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            predictions
        )
    )
