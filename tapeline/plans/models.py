"""Jobs that train models on the store. Forecasting models are evaluated on a later, held-out period."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tapeline.catalog import KLINES, LATEST_PRICES, ORDER_BOOK, RECENT_TRADES
from tapeline.functions.epochs import with_timestamps
from tapeline.learning import bad_ticks, direction, regimes, volume
from tapeline.learning.betas import fit_market_betas
from tapeline.learning.linear import split_by_time
from tapeline.operators.books import get_valid_levels
from tapeline.operators.candles import compute_log_returns, get_valid_candles
from tapeline.operators.joins import union_per_table
from tapeline.sinks.parquet import publish
from tapeline.sources.archive import read_store
from tapeline.workspace import materialize, resolve_output_folder, report


def _read_valid_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_candles(read_store(spark, data_dir, KLINES))


def learn_market_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's market beta from log returns."""
    return fit_market_betas(compute_log_returns(_read_valid_candles(spark, data_dir)))


def learn_volume_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to forecast log volume for the next 30 minutes, and score the most recent 20% of candles."""
    train_df, test_df = split_by_time(
        materialize(volume.build_volume_examples(_read_valid_candles(spark, data_dir))),
        "open_time",
    )
    model = volume.fit_volume_model(train_df)
    predictions = volume.with_forecast(test_df, model)
    report(
        resolve_output_folder(spark, out_dir),
        "volume_forecast",
        **volume.evaluate_forecast(predictions),
        model=asdict(model)
    )
    return with_timestamps(predictions, "open_time").select(
        "symbol", "open_time", "actual", "baseline", "predicted"
    )


def learn_book_direction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on order book features to predict whether the next candle closes higher, and score the most recent 20%."""
    levels = get_valid_levels(read_store(spark, data_dir, ORDER_BOOK))
    examples = materialize(
        direction.build_book_examples(levels, read_store(spark, data_dir, KLINES))
    )
    train_df, test_df = split_by_time(examples, "captured_at")
    model = direction.fit_direction_model(train_df)
    predictions = direction.with_probability(test_df, model)
    report(
        resolve_output_folder(spark, out_dir),
        "book_direction",
        auc=direction.area_under_curve(predictions),
        model=asdict(model),
    )
    return predictions.select("symbol", "update_id", "label", "probability")


def learn_candle_regimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster candles into four market regimes, and save the model for labelling future candles."""
    features = materialize(
        regimes.build_regime_features(_read_valid_candles(spark, data_dir))
    )
    model = regimes.fit_regimes(features)
    model.save(resolve_output_folder(spark, out_dir) / "regime_model")
    return with_timestamps(model.label(features), "open_time")


def learn_bad_ticks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: float = bad_ticks.TOLERANCE,
) -> DataFrame:
    """Compute each symbol's median candle range, and use it to flag outlier trades and prices as likely errors."""
    tables = (RECENT_TRADES, LATEST_PRICES)
    ticks = union_per_table(
        lambda table: bad_ticks.to_ticks(read_store(spark, data_dir, table), table),
        tables,
    )
    candles = materialize(
        _read_valid_candles(spark, data_dir).select(
            "symbol", "open_time", "high_price", "low_price", "volume"
        )
    )
    median_ranges = publish(
        bad_ticks.compute_median_ranges(candles),
        resolve_output_folder(spark, out_dir) / "usual_ranges",
    )
    return bad_ticks.flag_ticks(ticks, candles, median_ranges, tolerance)
