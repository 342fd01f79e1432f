"""Batch jobs that build market views from stored trades, order books and prices.

Trades and book levels are filtered to complete rows with a positive price and quantity, and
deduplicated by keeping the last loaded row. Symbols are matched exactly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tapeline.catalog import LATEST_PRICES, ORDER_BOOK, RECENT_TRADES, TABLES
from tapeline.functions.epochs import from_micros
from tapeline.operators import books, trades
from tapeline.operators.overview import get_latest_prices, build_symbol_overview
from tapeline.operators.ranking import top_n
from tapeline.operators.tickers import compute_rolling_ticker
from tapeline.parallel import run_in_parallel
from tapeline.sources.archive import read_store
from tapeline.workspace import materialize


def _read_valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.get_valid_trades(read_store(spark, data_dir, RECENT_TRADES))


def _read_valid_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.get_valid_levels(read_store(spark, data_dir, ORDER_BOOK))


def candles_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an OHLCV candle for each symbol and 30-minute interval with at least one trade."""
    return trades.build_candles(_read_valid_trades(spark, data_dir))


def ticker_24h_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling 24-hour ticker as of every trade."""
    return compute_rolling_ticker(materialize(_read_valid_trades(spark, data_dir)))


def last_ten_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent trades per symbol, ranked newest first."""
    latest_df = top_n(
        _read_valid_trades(spark, data_dir),
        ["symbol"],
        [desc("time"), desc("trade_id")],
        10,
        "recency",
    )
    return latest_df.select(
        "symbol",
        "recency",
        "trade_id",
        "price",
        "qty",
        from_micros("time").alias("time"),
    )


def daily_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily turnover, VWAP and market share."""
    return trades.with_market_share(
        trades.compute_daily_summary(_read_valid_trades(spark, data_dir))
    )


def approx_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of notional value per symbol, as thresholds for detecting large trades."""
    return trades.estimate_size_percentiles(_read_valid_trades(spark, data_dir))


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the latest best bid and ask at or before the trade time."""
    join_inputs = [
        _read_valid_trades(spark, data_dir),
        books.aggregate_snapshot_quotes(_read_valid_levels(spark, data_dir)),
    ]
    return trades.with_quotes(*run_in_parallel(spark, materialize, join_inputs))


def book_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten levels on each side of every book snapshot, with cumulative depth."""
    return books.get_top_levels(_read_valid_levels(spark, data_dir), 10)


def book_best_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid and ask, spread, mid price and bid share of quantity for every book snapshot."""
    captured_at = from_micros("captured_at").alias("captured_at")
    return books.aggregate_snapshot_quotes(_read_valid_levels(spark, data_dir)).select(
        *books.SNAPSHOT_KEY,
        captured_at,
        "best_bid",
        "best_ask",
        "spread",
        "mid_price",
        "bid_share"
    )


def book_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all levels of each symbol's latest order book snapshot."""
    return books.get_current_book(read_store(spark, data_dir, ORDER_BOOK)).select(
        "symbol",
        "side",
        "price",
        "update_id",
        "quantity",
        from_micros("captured_at").alias("captured_at"),
    )


def latest_price_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid price per symbol, by poll time rather than load time."""
    return get_latest_prices(read_store(spark, data_dir, LATEST_PRICES)).withColumn(
        "time", from_micros("time")
    )


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the latest values from all five store tables into one dashboard row per symbol."""
    return build_symbol_overview(
        {table.name: read_store(spark, data_dir, table) for table in TABLES}
    )
