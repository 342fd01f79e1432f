"""Parse exchange API response bodies into typed rows.

A body contains entries: a single object, the elements of an array, or the levels of an order book.
An entry is valid if it has every field its table requires, with prices and amounts as finite numbers
or numeric strings, and ids, counts and times as integers. An invalid entry never affects other entries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    from_json,
    get,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from tapeline.catalog import RESPONSE_COLUMNS, Columns, to_struct_ddl
from tapeline.functions.epochs import from_epoch, truncate_to_hour
from tapeline.functions.json_values import (
    OTHER_FIELDS,
    mark_quoted_strings,
    once,
    extract_unknown_fields,
    parse_json_strict,
    parse_array_lenient,
    parse_unquoted_integer,
    quote_numeric_field,
    with_once,
)
from tapeline.functions.numbers import number_from_text

HTTP_OK = 200
HTTP_SERVER_ERROR = 500

# 429 is Too Many Requests; exchanges return 418 after banning a client that ignores the rate limit.
HTTP_THROTTLED = (429, 418)

# Schema for responses that could not be fully loaded, including the raw body.
REJECT_COLUMNS: Columns = RESPONSE_COLUMNS | {
    "reason": "string",
    "bad_entries": "bigint",
    "good_entries": "bigint",
}


@dataclass(frozen=True)
class _FieldType:
    """A JSON field type, parsed as ``json_type`` and converted to ``sql_type`` by ``read`` (null if invalid)."""

    json_type: str
    sql_type: str
    read: Callable[[Column], Column] = lambda value: value


_TEXT = _FieldType("string", "string")
_NUMBER = _FieldType("string", "double", number_from_text)
_NUMERIC_TEXT = _FieldType(
    "string", "string", lambda text: when(number_from_text(text).isNotNull(), text)
)
_INTEGER = _FieldType("bigint", "bigint")
_SMALL_INTEGER = _FieldType("bigint", "int", lambda value: value.try_cast("int"))
_EPOCH_MILLIS = _FieldType(
    "bigint", "timestamp_ntz", lambda value: from_epoch(value, "ms")
)

# Maps each column to its API field name or array index, and its field type.
_Fields = dict[str, tuple[str | int, _FieldType]]

_PRICE_FIELDS: _Fields = {"price": ("price", _NUMBER)}
_TICKER_FIELDS: _Fields = {
    "symbol": ("symbol", _TEXT),
    "open_price": ("openPrice", _NUMBER),
    "high_price": ("highPrice", _NUMBER),
    "low_price": ("lowPrice", _NUMBER),
    "last_price": ("lastPrice", _NUMBER),
    "volume": ("volume", _NUMBER),
    "quote_volume": ("quoteVolume", _NUMERIC_TEXT),
    "open_time": ("openTime", _EPOCH_MILLIS),
    "close_time": ("closeTime", _EPOCH_MILLIS),
    "first_id": ("firstId", _INTEGER),
    "last_id": ("lastId", _INTEGER),
    "count": ("count", _INTEGER),
}
_KLINE_FIELDS: _Fields = {
    "open_time": (0, _EPOCH_MILLIS),
    "open_price": (1, _NUMBER),
    "high_price": (2, _NUMBER),
    "low_price": (3, _NUMBER),
    "close_price": (4, _NUMBER),
    "volume": (5, _NUMBER),
    "close_time": (6, _EPOCH_MILLIS),
    "num_trades": (8, _SMALL_INTEGER),
}
_TRADE_FIELDS: _Fields = {
    "trade_id": ("id", _INTEGER),
    "price": ("price", _NUMBER),
    "qty": ("qty", _NUMBER),
    "time": ("time", _EPOCH_MILLIS),
}
_LEVEL_FIELDS: _Fields = {"price": (0, _NUMBER), "quantity": (1, _NUMBER)}

_POSITIONAL_SCHEMA = "array<string>"


def _get_sql_types(fields: _Fields) -> Columns:
    return {name: field_type.sql_type for name, (_, field_type) in fields.items()}


def _build_json_schema(fields: _Fields) -> str:
    return to_struct_ddl(
        {source: field_type.json_type for source, field_type in fields.values()}
    )


def _entry(item: Column, fields: _Fields, *leading_cols: Column) -> Column:
    def extract_field(source: str | int, field_type: _FieldType) -> Column:
        if isinstance(source, str):
            return item[source]
        # Positional arrays mix types, so every element was parsed as a string.
        return (
            parse_unquoted_integer(get(item, source))
            if field_type.json_type == "bigint"
            else get(item, source)
        )

    return struct(
        *leading_cols,
        *[
            field_type.read(extract_field(source, field_type)).alias(name)
            for name, (source, field_type) in fields.items()
        ],
    )


def _parse_object(body: Column, fields: _Fields) -> Column:
    parsed = parse_json_strict(body, _build_json_schema(fields))
    return once(
        parsed, lambda item: when(item.isNotNull(), array(_entry(item, fields)))
    )


def _parse_ticker(body: Column) -> Column:
    unknown_fields = extract_unknown_fields(
        from_json(body, "map<string, variant>"),
        [source for source, _ in _TICKER_FIELDS.values()],
    )
    tickers = _parse_object(quote_numeric_field(body, "quoteVolume"), _TICKER_FIELDS)
    return transform(
        tickers, lambda ticker: ticker.withField(OTHER_FIELDS, unknown_fields)
    )


def _parse_array(body: Column, fields: _Fields, element_schema: str) -> Column:
    items = coalesce(
        parse_json_strict(body, f"array<{element_schema}>"),
        parse_array_lenient(body, element_schema),
    )
    return transform(items, lambda item: _entry(item, fields))


def _parse_book_levels(body: Column) -> Column:
    def extract_levels(book: Column) -> Column:
        def extract_side(field: str, side: str) -> Column:
            leading_cols = book["lastUpdateId"].alias("update_id"), lit(side).alias(
                "side"
            )
            levels = coalesce(
                book[field], parse_array_lenient(body, _POSITIONAL_SCHEMA, field)
            )
            return transform(
                levels, lambda level: _entry(level, _LEVEL_FIELDS, *leading_cols)
            )

        return when(
            book["lastUpdateId"].isNotNull(),
            concat(extract_side("bids", "bid"), extract_side("asks", "ask")),
        )

    side_types = dict.fromkeys(["bids", "asks"], f"array<{_POSITIONAL_SCHEMA}>")
    return once(
        parse_json_strict(body, to_struct_ddl({"lastUpdateId": "bigint"} | side_types)),
        extract_levels,
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """An API endpoint and its target table, ``name``.

    Attributes:
        entries: parses a body into an array of typed entries, or null if the body is malformed.
        from_response: the columns taken from the response metadata rather than from the body.
        widens: whether entries retain unknown fields, which become new table columns (schema evolution).
    """

    name: str
    endpoint: str
    columns: Columns
    entries: Callable[[Column], Column]
    from_response: dict[str, str]
    widens: bool = False

    @property
    def extras(self) -> list[str]:
        """The extra columns that ``extract_feed_rows`` must keep for schema evolution."""
        return [f"_entry.{OTHER_FIELDS}"] if self.widens else []


PRICE_FEED = Feed(
    name="latest_prices",
    endpoint="price",
    columns={
        "symbol": "string",
        **_get_sql_types(_PRICE_FIELDS),
        "time": "timestamp_ntz",
    },
    entries=lambda body: _parse_object(body, _PRICE_FIELDS),
    from_response={"symbol": "symbol", "time": "captured_at"},
)
TICKER_FEED = Feed(
    name="daily_ticker",
    endpoint="ticker",
    columns=_get_sql_types(_TICKER_FIELDS),
    entries=_parse_ticker,
    from_response={},
    widens=True,
)
KLINES_FEED = Feed(
    name="klines",
    endpoint="klines",
    columns={"symbol": "string", **_get_sql_types(_KLINE_FIELDS)},
    entries=lambda body: _parse_array(
        mark_quoted_strings(body), _KLINE_FIELDS, _POSITIONAL_SCHEMA
    ),
    from_response={"symbol": "symbol"},
)
TRADES_FEED = Feed(
    name="recent_trades",
    endpoint="trades",
    columns={"symbol": "string", **_get_sql_types(_TRADE_FIELDS)},
    entries=lambda body: _parse_array(
        body, _TRADE_FIELDS, _build_json_schema(_TRADE_FIELDS)
    ),
    from_response={"symbol": "symbol"},
)
DEPTH_FEED = Feed(
    name="order_book",
    endpoint="depth",
    columns={
        "update_id": "bigint",
        "symbol": "string",
        "side": "string",
        **_get_sql_types(_LEVEL_FIELDS),
        "captured_at": "timestamp_ntz",
    },
    entries=_parse_book_levels,
    from_response={"symbol": "symbol", "captured_at": "captured_at"},
)

FEEDS = (PRICE_FEED, TICKER_FEED, KLINES_FEED, TRADES_FEED, DEPTH_FEED)


def is_successful() -> Column:
    """Return whether the response status is 200. Timeouts have a null status and count as failures."""
    return col("status").eqNullSafe(HTTP_OK)


def filter_by_feeds(responses: DataFrame, *feeds: Feed) -> DataFrame:
    """Filter responses to the endpoints of the given feeds."""
    return responses.filter(col("endpoint").isin([feed.endpoint for feed in feeds]))


# Cache these two large expressions so that a stream does not rebuild them for every micro-batch.
@cache
def _parse_entries(feed: Feed) -> Column:
    return when(
        is_successful() & (col("endpoint") == feed.endpoint), feed.entries(col("body"))
    ).alias(feed.name)


@cache
def _filter_valid_entries(feed: Feed) -> Column:
    required_fields = [name for name in feed.columns if name not in feed.from_response]
    valid_entries = F.filter(
        f"_found.{feed.name}",
        lambda entry: reduce(
            and_, [entry[name].isNotNull() for name in required_fields]
        ),
    )
    return valid_entries.alias(feed.name)


def parse_responses(responses: DataFrame, *feeds: Feed) -> DataFrame:
    """Parse and validate responses for the given feeds in a single pass, keeping every row.

    Adds ``entries``, a struct of each feed's valid entries; the counts ``good_entries`` and
    ``bad_entries``; and a rejection ``reason``: 'failed_request', 'bad_body', 'bad_entries' or null.
    ``body`` is set to null unless the response has a rejection reason.
    """
    endpoint, body = col("endpoint"), col("body")

    def count_entries(struct_col: str) -> Column:
        return coalesce(
            *[array_size(f"{struct_col}.{feed.name}") for feed in feeds]
        ).cast("bigint")

    total_count = count_entries("_found")
    valid_count = count_entries("entries")
    reason = (
        when(~is_successful(), "failed_request")
        .when(
            total_count.isNull() & endpoint.isin([feed.endpoint for feed in feeds]),
            "bad_body",
        )
        .when(total_count > valid_count, "bad_entries")
    )
    return (
        responses.transform(with_once, "_found", struct(*map(_parse_entries, feeds)))
        .transform(with_once, "entries", struct(*map(_filter_valid_entries, feeds)))
        .withColumns(
            {
                "good_entries": zeroifnull(valid_count),
                "bad_entries": zeroifnull(total_count - valid_count),
                "reason": reason,
            }
        )
        .withColumn("body", when(col("reason").isNotNull(), body))
        .drop("_found")
    )


def get_rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the ``REJECT_COLUMNS`` of parsed responses that could not be fully loaded."""
    return parsed_df.filter(col("reason").isNotNull()).select(*REJECT_COLUMNS)


def extract_feed_rows(
    parsed_df: DataFrame, feed: Feed, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Explode the feed's valid entries into rows matching its schema.

    ``keep`` lists extra columns to prepend: response columns, or ``place``, the entry's order in its body.
    """
    feed_cols = [
        col(feed.from_response.get(name, f"_entry.{name}")).alias(name)
        for name in feed.columns
    ]
    entries = posexplode(f"entries.{feed.name}").alias("place", "_entry")
    return parsed_df.select("*", entries).select(*keep, *feed_cols)


def summarize_runs(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Summarize each polling run's time range, requests and endpoint-symbol pairs with no successful response."""
    endpoints = [feed.endpoint for feed in feeds]
    # Use a bitmask to aggregate successful endpoints per symbol and per run without collecting a set.
    endpoint_bits = create_map(
        *[
            lit(item)
            for index, name in enumerate(endpoints)
            for item in (name, 1 << index)
        ]
    )
    per_symbol = (
        responses.drop("body")
        .distinct()
        .groupBy("run_id", "symbol")
        .agg(
            F.min("captured_at").alias("started_at"),
            F.max("captured_at").alias("ended_at"),
            count("*").alias("requests"),
            count_if(~is_successful()).alias("failed"),
            zeroifnull(
                bit_or(when(is_successful(), endpoint_bits[col("endpoint")]))
            ).alias("answered"),
        )
    )
    return per_symbol.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("requests").alias("requests"),
        F.sum("failed").alias("failed"),
        count("*").alias("symbols"),
        F.sum(len(endpoints) - bit_count("answered")).alias("unanswered"),
        (len(endpoints) - bit_count(bit_or("answered")))
        .cast("bigint")
        .alias("dead_endpoints"),
    )


def summarize_hourly_requests(responses: DataFrame) -> DataFrame:
    """Compute request counts, failures by cause and the failure rate per endpoint and hour."""
    status = col("status")
    failure_conditions = {
        "timeouts": status.isNull(),
        "throttled": status.isin(*HTTP_THROTTLED),
        "server_errors": status >= HTTP_SERVER_ERROR,
    }
    return (
        responses.select("response_id", "endpoint", "status", "captured_at")
        .distinct()
        .groupBy("endpoint", truncate_to_hour(col("captured_at")).alias("hour_start"))
        .agg(
            count("*").alias("requests"),
            count_if(~is_successful()).alias("failed"),
            *[
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
        )
        .withColumn("failure_rate", col("failed") / col("requests"))
    )
