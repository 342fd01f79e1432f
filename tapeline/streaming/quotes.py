"""Live views of prices and order books.

Each view keeps one row or snapshot per symbol between batches and reduces each batch with a regular
parallel aggregation, so a symbol's messages are never all routed to a single stateful function.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    try_subtract,
    when,
)

from tapeline.catalog import Columns
from tapeline.functions.epochs import HOUR, MINUTE, from_micros, to_micros
from tapeline.functions.numbers import floor_div
from tapeline.operators.blocks import with_balanced_blocks
from tapeline.operators.books import (
    ASK,
    BID,
    SNAPSHOT_KEY,
    best_price_aggs,
    filter_latest_snapshot,
    on_side,
)
from tapeline.operators.joins import as_of_join, join_summary, union_all
from tapeline.operators.ranges import (
    compute_covering_ranges,
    build_range_filter,
    in_ranges,
)
from tapeline.operators.sequences import MIN, RunningAggregate, with_running_aggregates
from tapeline.operators.trades import TRADE_COLUMNS
from tapeline.sinks.keyed import KeyedTable
from tapeline.sinks.parquet import AppendTable, RollingTable
from tapeline.sinks.searched import SortedRunTable
from tapeline.streaming.runner import Streams
from tapeline.streaming.ticks import LEVEL_COLUMNS, PRICE_COLUMNS
from tapeline.workspace import cached, scratch_copy

ARRIVAL_COLUMNS = ("msg_time", "msg_partition", "msg_offset")

_ALERT_COLUMNS: Columns = {
    "symbol": "string",
    "time": "timestamp_ntz",
    "price": "double",
    "previous_time": "timestamp_ntz",
    "previous_price": "double",
    "price_ratio": "double",
}


def _get_latest_prices(prices: DataFrame) -> DataFrame:
    return (
        prices.groupBy("symbol")
        .agg(F.max(struct("time", "price")).alias("newest"))
        .select("symbol", "newest.*")
    )


def price_board(streams: Streams, prices: DataFrame) -> KeyedTable:
    """Maintain a table of each symbol's latest price by event time, using the higher price to break ties."""
    latest_prices = _get_latest_prices(prices).select(
        "symbol", "price", from_micros("time").alias("time")
    )
    table = KeyedTable(
        streams.folder / "price_board", dict(latest_prices.dtypes), ["symbol"]
    )
    streams.upsert("price_board", latest_prices, table)
    return table


def _aggregate_top_of_book(levels: DataFrame) -> DataFrame:
    level_counts = [
        count(on_side(side, "price")).alias(f"{side}_levels") for side in (BID, ASK)
    ]
    return levels.groupBy(*SNAPSHOT_KEY).agg(*best_price_aggs(), *level_counts)


def start_top_of_book(streams: Streams, levels: DataFrame) -> KeyedTable:
    """Maintain a table of the best prices and level counts in each symbol's latest snapshot.

    The snapshot's levels are stored between batches because a snapshot can span multiple batches.
    """
    levels_table = RollingTable(streams.folder / "current_levels", LEVEL_COLUMNS)
    table = KeyedTable(
        streams.folder / "book_tops",
        dict(_aggregate_top_of_book(levels).dtypes),
        ["symbol"],
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            levels_table.replace(
                filter_latest_snapshot(
                    batch_df.unionByName(levels_table.read())
                ).distinct(),
                batch_id,
            )
            affected_keys = batch_df.select(*SNAPSHOT_KEY).distinct()
            table.upsert(
                _aggregate_top_of_book(levels_table.read()).join(
                    affected_keys, list(SNAPSHOT_KEY), "left_semi"
                ),
                batch_id,
            )

    streams.each_batch("book_tops", levels, write_batch, table.has_batch)
    return table


def _deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Deduplicate prices by symbol and time, keeping the earliest ``arrival``."""
    first_arrivals = prices.groupBy("symbol", "time").agg(
        F.min(struct("arrival", "price")).alias("first")
    )
    return first_arrivals.select("symbol", "time", "first.*")


def _detect_price_jumps(prices: DataFrame, threshold: float) -> DataFrame:
    """Return alerts for relative price changes above ``threshold``. ``prices`` must be unique by symbol and time.

    A price is accepted if it arrived before every price with a later event time. The first of those to
    arrive is the next accepted price, so one running minimum in reverse time order determines both.
    """
    blocked_prices = with_balanced_blocks(prices, ["symbol"], "time", lane=lit(0))
    next_price_agg = RunningAggregate(
        MIN, struct("arrival", "time", "price"), inclusive=False, backward=True
    )
    with_next_price = with_running_aggregates(
        blocked_prices, ["symbol"], "time", col("block"), next=next_price_agg
    )
    ratio = col("next.price") / col("price")
    jumps = with_next_price.filter(
        (col("arrival") < col("next.arrival"))
        & ~ratio.between(1 - threshold, 1 + threshold)
    )
    alerts = jumps.select(
        "symbol",
        from_micros("next.time"),
        "next.price",
        from_micros("time"),
        "price",
        ratio,
    )
    return alerts.toDF(*_ALERT_COLUMNS)


def start_price_alerts(
    streams: Streams, prices: DataFrame, threshold: float = 0.02
) -> AppendTable:
    """Append an alert when the relative change from a symbol's previous accepted price exceeds ``threshold``.

    ``prices`` must include ``ARRIVAL_COLUMNS``. A price is accepted if its event time is later than that of
    all earlier arrivals for its symbol, so duplicate and stale prices never trigger alerts. Batches may
    arrive in any order: their prices are staged in a table and evaluated once the stream has caught up.
    """
    accepted_table = RollingTable(streams.folder / "accepted_prices", PRICE_COLUMNS)
    table = AppendTable(streams.folder / "price_alerts", _ALERT_COLUMNS)

    def get_cycle_id() -> str:
        return f"after-{accepted_table.newest().number:010d}"

    def get_staging_table() -> AppendTable:
        return AppendTable(
            streams.folder / "held_prices" / get_cycle_id(),
            PRICE_COLUMNS | {"arrival": "array<bigint>"},
        )

    def process_staged_prices() -> None:
        if not get_staging_table().batch_count():
            return
        # An empty array sorts first, so prices accepted in previous cycles count as the earliest arrivals.
        prices = (
            get_staging_table()
            .read()
            .unionByName(
                accepted_table.read().withColumn(
                    "arrival", array().cast("array<bigint>")
                )
            )
        )
        # Write alerts first: until the accepted prices are updated, a retry gets the same staged prices and alerts.
        if not table.has_batch(get_cycle_id()):
            with scratch_copy(_deduplicate_prices(prices)) as deduped_prices:
                table.append(
                    _detect_price_jumps(deduped_prices, threshold), get_cycle_id()
                )
        accepted_table.replace(
            _get_latest_prices(_deduplicate_prices(prices)), get_cycle_id()
        )

    # If a run was interrupted between those two writes, complete it before staging more prices.
    if table.has_batch(get_cycle_id()):
        process_staged_prices()
    arrival = array(to_micros(col("msg_time")), "msg_partition", "msg_offset").alias(
        "arrival"
    )
    streams.each_batch(
        "price_alerts",
        prices.select(*PRICE_COLUMNS, arrival),
        write=lambda batch_df, batch_id: get_staging_table().append(batch_df, batch_id),
        written=lambda batch_id: get_staging_table().has_batch(batch_id),
        caught_up=process_staged_prices,
    )
    return table


def start_priced_trades(
    streams: Streams, trades: DataFrame, prices: DataFrame, max_age: int = 5 * MINUTE
) -> KeyedTable:
    """Maintain a table of distinct trades, as-of joined to their symbol's latest price within ``max_age``.

    Either side can be arbitrarily late, so a stream-stream join could never evict its state, and it
    would match each trade with every price in range. Both sides are stored in tables instead. Each batch
    looks up prices for its own trades and for any stored trades that its new prices could affect.
    """
    prices_table = SortedRunTable(
        streams.folder / "polled_prices", PRICE_COLUMNS, "time"
    )
    columns = TRADE_COLUMNS | {"quoted_price": "double", "quote_time": "bigint"}
    table = KeyedTable(
        streams.folder / "priced_trades", columns, list(TRADE_COLUMNS), sort_by="time"
    )
    time_bucket = floor_div(col("time"), max_age)

    def read_affected_trades(new_prices: DataFrame) -> DataFrame:
        range_filter = build_range_filter(new_prices, "time", HOUR, after=max_age)
        stored_trades = table.read(lambda df: df.filter(range_filter)).withColumn(
            "slot", time_bucket
        )
        affected_buckets = new_prices.select(
            "symbol", explode(array(time_bucket, time_bucket + 1)).alias("slot")
        ).distinct()
        return join_summary(
            stored_trades, affected_buckets, ["symbol", "slot"], "left_semi"
        ).select(*TRADE_COLUMNS)

    def enrich_with_prices(trades_to_price: DataFrame) -> DataFrame:
        time_ranges = [
            (low - max_age, high)
            for low, high in compute_covering_ranges(trades_to_price, "time", HOUR)
        ]
        quotes = prices_table.read(time_ranges).filter(in_ranges("time", time_ranges))
        quote = when(try_subtract("time", "quote.time") <= max_age, col("quote"))
        joined = as_of_join(trades_to_price, quotes, ["symbol"], "time", "quote")
        return joined.withColumns(
            {"quoted_price": quote["price"], "quote_time": quote["time"]}
        )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with ExitStack() as stack:
            deduped_ticks = stack.enter_context(cached(batch_df.distinct()))
            new_prices = deduped_ticks.filter(col("trade_id").isNull())
            prices_table.append(new_prices, batch_id)
            trades_to_price = deduped_ticks.filter(col("trade_id").isNotNull())
            if table.folder.exists():
                trades_to_price = stack.enter_context(
                    cached(
                        trades_to_price.unionByName(
                            read_affected_trades(new_prices)
                        ).distinct()
                    )
                )
            table.upsert(enrich_with_prices(trades_to_price), batch_id)

    streams.each_batch(
        "priced_trades", union_all([trades, prices]), write_batch, table.has_batch
    )
    return table
