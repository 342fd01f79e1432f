"""Streaming jobs that maintain live market views from the CDC topics."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.catalog import LATEST_PRICES, ORDER_BOOK, RECENT_TRADES
from tapeline.functions.epochs import with_timestamps
from tapeline.operators.changes import row_changes
from tapeline.sources.archive import stream_messages
from tapeline.streaming.candles import (
    final_candles,
    start_live_candles,
    start_sliding_tickers,
)
from tapeline.streaming.quotes import (
    ARRIVAL_COLUMNS,
    start_top_of_book,
    start_price_alerts,
    price_board,
    start_priced_trades,
)
from tapeline.streaming.runner import Streams
from tapeline.streaming.ticks import (
    parse_created_levels,
    parse_created_prices,
    parse_created_trades,
)
from tapeline.streaming.totals import start_symbol_totals
from tapeline.workspace import resolve_output_folder


def stream_candles_live(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain 30-minute candles from the trade topic, updating them for late trades with no lateness limit."""
    with Streams(resolve_output_folder(spark, out_dir)) as streams:
        candles = start_live_candles(
            streams,
            parse_created_trades(stream_messages(spark, data_dir, RECENT_TRADES)),
        )
    return candles.read()


def stream_candles_final(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each 30-minute candle once, when it is final, and quarantine trades more than an hour late."""
    messages = stream_messages(spark, data_dir, RECENT_TRADES)
    with Streams(resolve_output_folder(spark, out_dir)) as streams:
        candles = final_candles(
            streams, parse_created_trades(messages, ARRIVAL_COLUMNS)
        )
    return candles.read()


def stream_ticker_24h(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a ticker per symbol from the trade topic, over a 24-hour window that slides hourly."""
    with Streams(resolve_output_folder(spark, out_dir)) as streams:
        tickers = start_sliding_tickers(
            streams,
            parse_created_trades(stream_messages(spark, data_dir, RECENT_TRADES)),
        )
    return tickers.read()


def stream_price_board(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest price per symbol. An out-of-order price never overwrites a newer one."""
    with Streams(resolve_output_folder(spark, out_dir)) as streams:
        latest_prices = price_board(
            streams,
            parse_created_prices(stream_messages(spark, data_dir, LATEST_PRICES)),
        )
    return latest_prices.read()


def stream_book_top(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each symbol's best bid and ask as snapshot levels arrive incrementally."""
    with Streams(resolve_output_folder(spark, out_dir)) as streams:
        top_of_book = start_top_of_book(
            streams, parse_created_levels(stream_messages(spark, data_dir, ORDER_BOOK))
        )
    return top_of_book.read()


def stream_price_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a symbol's price changes by more than 2% from the previous price."""
    messages = stream_messages(spark, data_dir, LATEST_PRICES)
    with Streams(resolve_output_folder(spark, out_dir)) as streams:
        alerts = start_price_alerts(
            streams, parse_created_prices(messages, ARRIVAL_COLUMNS)
        )
    return alerts.read()


def stream_trades_with_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each streamed trade to the latest price polled in the prior five minutes, regardless of arrival order."""
    trades = parse_created_trades(stream_messages(spark, data_dir, RECENT_TRADES))
    prices = parse_created_prices(stream_messages(spark, data_dir, LATEST_PRICES))
    with Streams(resolve_output_folder(spark, out_dir)) as streams:
        priced_trades = start_priced_trades(streams, trades, prices)
    return with_timestamps(priced_trades.read(), "time", "quote_time").select(
        "symbol", "trade_id", "time", "price", "qty", "quoted_price", "quote_time"
    )


def stream_symbol_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each symbol's trade totals from the CDC stream, applying retractions for updates and deletes."""
    with Streams(resolve_output_folder(spark, out_dir)) as streams:
        totals = start_symbol_totals(
            streams,
            row_changes(stream_messages(spark, data_dir, RECENT_TRADES), RECENT_TRADES),
        )
    return totals.read()
