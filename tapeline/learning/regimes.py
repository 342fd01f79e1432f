"""Market regime detection using k-means clustering on candle return, range and activity."""

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tapeline.catalog import Columns
from tapeline.functions.numbers import log_ratio
from tapeline.operators.joins import join_summary
from tapeline.parallel import run_in_parallel
from tapeline.sinks.parquet import SnapshotTable, create_single_row_df
from tapeline.workspace import Folder, cached

FEATURES = ("log_move", "log_range", "activity")

# Resolution of the grid used to bin candles before clustering, in cells per standard deviation.
_CELLS_PER_STDDEV = 8

_MODEL_COLUMNS: Columns = {
    "means": "array<double>",
    "scales": "array<double>",
    "centres": "array<array<double>>",
}


def build_regime_features(candles: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for candles with positive volume. Activity measures volume relative to the symbol's mean."""
    traded_candles = candles.filter(col("volume") > 0)
    avg_volumes = traded_candles.groupBy("symbol").agg(
        avg("volume").alias("usual_volume")
    )
    return join_summary(traded_candles, avg_volumes, ["symbol"]).select(
        "symbol",
        "open_time",
        log_ratio(col("close_price"), col("open_price")).alias("log_move"),
        log_ratio(col("high_price"), col("low_price")).alias("log_range"),
        log1p(col("volume") / col("usual_volume")).alias("activity"),
    )


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (col(name) - mean) * scale
        for name, mean, scale in zip(FEATURES, means, scales, strict=True)
    ]


@dataclass(frozen=True)
class RegimeModel:
    """Regime cluster centres, with the means and scale factors used to standardise the features."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def label(self, features: DataFrame) -> DataFrame:
        """Add a ``regime`` column with the index of the nearest cluster centre."""
        scaled_features = _standardise_features(self.means, self.scales)
        distances = [
            struct(
                sum(
                    (value - coord) ** 2
                    for value, coord in zip(scaled_features, centre, strict=True)
                ).alias("distance"),
                lit(regime_id).alias("regime"),
            )
            for regime_id, centre in enumerate(self.centres)
        ]
        return features.withColumn("regime", array_min(array(*distances))["regime"])

    def save(self, folder: Folder) -> None:
        """Save the model as the latest snapshot in ``folder``."""
        SnapshotTable(folder, _MODEL_COLUMNS).replace(
            create_single_row_df(folder.spark, **asdict(self))
        )

    @classmethod
    def load(cls, folder: Folder) -> "RegimeModel":
        """Load the most recently saved model from ``folder``."""
        return cls(**SnapshotTable(folder, _MODEL_COLUMNS).read().first().asDict())


def fit_regimes(
    features: DataFrame, num_regimes: int = 4, num_restarts: int = 4
) -> RegimeModel:
    """Cluster the standardised features and return the lowest-cost model across random restarts.

    K-means runs on the means of fine grid cells, weighted by row count. The number of cells levels off
    as the data grows, and the candles are scanned twice regardless of the number of iterations and restarts.
    """
    means, scales = features.agg(
        array(*[zeroifnull(avg(name)) for name in FEATURES]),
        array(
            *[
                when(F.min(name) < F.max(name), 1 / stddev_pop(name)).otherwise(0.0)
                for name in FEATURES
            ]
        ),
    ).first()
    if not any(scales):
        return RegimeModel(means, scales, [[0.0] * len(FEATURES)])

    scaled_features = _standardise_features(means, scales)
    grid = features.groupBy(
        *[floor(value * _CELLS_PER_STDDEV) for value in scaled_features]
    ).agg(
        array_to_vector(array(*[avg(value) for value in scaled_features])).alias(
            "features"
        ),
        count("*").alias("weight"),
    )
    with cached(grid.select("features", "weight")) as cells:

        def fit_kmeans(seed: int) -> KMeansModel:
            return KMeans(k=num_regimes, weightCol="weight", seed=seed, tol=0.02).fit(
                cells
            )

        best_model = min(
            run_in_parallel(cells.sparkSession, fit_kmeans, range(num_restarts)),
            key=lambda model: model.summary.trainingCost,
        )
    return RegimeModel(
        means, scales, sorted(centre.tolist() for centre in best_model.clusterCenters())
    )
