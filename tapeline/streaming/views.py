"""Registry of streaming views and the topics each one consumes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapeline.catalog import LATEST_PRICES, ORDER_BOOK, RECENT_TRADES, TableSpec
from tapeline.operators.changes import row_changes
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


@dataclass(frozen=True)
class TopicStreams:
    """Input streams for the views, parsed from each table's ``messages`` according to the ``unwrap`` flag."""

    messages: Callable[[TableSpec], DataFrame]
    unwrap: bool = False

    def trades(self, *extra_columns: str) -> DataFrame:
        return parse_created_trades(
            self.messages(RECENT_TRADES), extra_columns, self.unwrap
        )

    def prices(self, *extra_columns: str) -> DataFrame:
        return parse_created_prices(
            self.messages(LATEST_PRICES), extra_columns, self.unwrap
        )

    def levels(self) -> DataFrame:
        return parse_created_levels(self.messages(ORDER_BOOK), self.unwrap)

    def trade_changes(self) -> DataFrame:
        return row_changes(self.messages(RECENT_TRADES), RECENT_TRADES, self.unwrap)


# Each entry starts a view's queries and maintains a table of the same name in the streaming output directory.
VIEWS: dict[str, Callable[[Streams, TopicStreams], object]] = {
    "live_candles": lambda streams, topics: start_live_candles(
        streams, topics.trades()
    ),
    "final_candles": lambda streams, topics: final_candles(
        streams, topics.trades(*ARRIVAL_COLUMNS)
    ),
    "sliding_tickers": lambda streams, topics: start_sliding_tickers(
        streams, topics.trades()
    ),
    "price_board": lambda streams, topics: price_board(streams, topics.prices()),
    "book_tops": lambda streams, topics: start_top_of_book(streams, topics.levels()),
    "price_alerts": lambda streams, topics: start_price_alerts(
        streams, topics.prices(*ARRIVAL_COLUMNS)
    ),
    "priced_trades": lambda streams, topics: start_priced_trades(
        streams, topics.trades(), topics.prices()
    ),
    "symbol_totals": lambda streams, topics: start_symbol_totals(
        streams, topics.trade_changes()
    ),
}
