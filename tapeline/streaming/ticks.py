"""Parse valid trades, prices and order book levels from CDC create events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapeline.catalog import LATEST_PRICES, ORDER_BOOK, RECENT_TRADES, Columns
from tapeline.functions.numbers import is_positive, number_from_text
from tapeline.operators.books import is_valid_level
from tapeline.operators.envelopes import extract_created_rows
from tapeline.operators.trades import TRADE_COLUMNS, is_valid_trade

PRICE_COLUMNS: Columns = {"symbol": "string", "time": "bigint", "price": "double"}
LEVEL_COLUMNS: Columns = {name: ORDER_BOOK.row[name] for name in ORDER_BOOK.natural_key}


def parse_created_trades(
    messages: DataFrame, keep_cols: Sequence[str] = (), unwrap: bool = False
) -> DataFrame:
    """Return complete trades with a positive price and quantity, preceded by the message columns in ``keep_cols``."""
    return (
        extract_created_rows(messages, RECENT_TRADES, keep_cols, unwrap=unwrap)
        .filter(is_valid_trade())
        .select(*keep_cols, *TRADE_COLUMNS)
    )


def parse_created_prices(
    messages: DataFrame, keep_cols: Sequence[str] = (), unwrap: bool = False
) -> DataFrame:
    """Return positive prices with a non-null symbol and time, preceded by the message columns in ``keep_cols``."""
    prices = extract_created_rows(messages, LATEST_PRICES, keep_cols, unwrap=unwrap)
    prices = prices.withColumn("price", number_from_text(col("price")))
    return (
        prices.dropna(subset=["symbol", "time"])
        .filter(is_positive(col("price")))
        .select(*keep_cols, *PRICE_COLUMNS)
    )


def parse_created_levels(messages: DataFrame, unwrap: bool = False) -> DataFrame:
    """Return the snapshot key, side and price of every valid order book level."""
    return (
        extract_created_rows(messages, ORDER_BOOK, unwrap=unwrap)
        .filter(is_valid_level())
        .select(*LEVEL_COLUMNS)
    )
