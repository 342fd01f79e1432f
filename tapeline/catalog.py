"""Schemas of the tables shared between jobs."""

from dataclasses import dataclass

# Maps column names to Spark SQL types, in table order.
Columns = dict[str, str]

TOPIC_PREFIX = "cdc.market."

# Schema of a landed exchange API response.
RESPONSE_COLUMNS: Columns = {
    "response_id": "bigint",
    "run_id": "bigint",
    "endpoint": "string",
    "symbol": "string",
    "status": "int",
    "body": "string",
    "captured_at": "timestamp_ntz",
}

# Schema of a CDC message, with one row per delivery.
MESSAGE_COLUMNS: Columns = {
    "topic": "string",
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "msg_time": "timestamp_ntz",
    "msg_key": "binary",
    "value": "binary",
}

# A message's position in its topic. Deliveries with the same partition and offset are duplicates.
POSITION_COLUMNS: Columns = {"msg_partition": "bigint", "msg_offset": "bigint"}

# CDC envelope fields retained on each stored row.
ENVELOPE_COLUMNS: Columns = {
    "source": "string",
    "op": "string",
    "ts_ms": "bigint",
    "transaction": "string",
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def to_struct_ddl(columns: Columns) -> str:
    """Format the columns as a DDL struct type."""
    return f"struct<{to_ddl(columns)}>"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Definition of a market data table, shared by CDC messages, the store and the mirror.

    Attributes:
        row: the serial ``id`` and the table's data columns.
        natural_key: the columns that identify a record across repeated polls.
        price: the name of the price column.
        times: the epoch columns, with the event time first.
        numeric_text: string columns that contain numeric values.
    """

    name: str
    row: Columns
    natural_key: tuple[str, ...]
    price: str
    times: tuple[str, ...]
    numeric_text: tuple[str, ...] = ()
    topic_prefix: str = TOPIC_PREFIX

    @property
    def topic(self) -> str:
        return self.topic_prefix + self.name

    @property
    def event_time(self) -> str:
        return self.times[0]

    @property
    def stored(self) -> Columns:
        """The schema of the store table and its mirror."""
        return self.row | ENVELOPE_COLUMNS


RECENT_TRADES = TableSpec(
    name="recent_trades",
    row={
        "id": "bigint",
        "symbol": "string",
        "trade_id": "bigint",
        "price": "double",
        "qty": "double",
        "time": "bigint",
    },
    natural_key=("symbol", "trade_id"),
    price="price",
    times=("time",),
)

ORDER_BOOK = TableSpec(
    name="order_book",
    row={
        "id": "bigint",
        "update_id": "bigint",
        "symbol": "string",
        "side": "string",
        "price": "double",
        "quantity": "double",
        "captured_at": "bigint",
    },
    natural_key=("symbol", "update_id", "side", "price"),
    price="price",
    times=("captured_at",),
)

DAILY_TICKER = TableSpec(
    name="daily_ticker",
    row={
        "id": "bigint",
        "symbol": "string",
        "open_price": "double",
        "high_price": "double",
        "low_price": "double",
        "last_price": "string",
        "volume": "double",
        "quote_volume": "string",
        "open_time": "bigint",
        "close_time": "bigint",
        "first_id": "bigint",
        "last_id": "bigint",
        "count": "bigint",
    },
    natural_key=("symbol", "close_time"),
    price="last_price",
    times=("close_time", "open_time"),
    numeric_text=("last_price", "quote_volume"),
)

KLINES = TableSpec(
    name="klines",
    row={
        "id": "bigint",
        "symbol": "string",
        "open_time": "bigint",
        "open_price": "double",
        "high_price": "double",
        "low_price": "double",
        "close_price": "double",
        "volume": "double",
        "close_time": "bigint",
        "num_trades": "int",
    },
    natural_key=("symbol", "open_time"),
    price="close_price",
    times=("open_time", "close_time"),
)

LATEST_PRICES = TableSpec(
    name="latest_prices",
    row={"id": "bigint", "symbol": "string", "price": "string", "time": "bigint"},
    natural_key=("symbol", "time"),
    price="price",
    times=("time",),
    numeric_text=("price",),
)

TABLES = (RECENT_TRADES, ORDER_BOOK, DAILY_TICKER, KLINES, LATEST_PRICES)
