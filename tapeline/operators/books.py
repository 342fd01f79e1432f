"""Order book transformations. A snapshot is one ``update_id`` of a symbol; a level is one price on one side."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, zeroifnull

from tapeline.catalog import ORDER_BOOK
from tapeline.functions.numbers import is_positive
from tapeline.operators.joins import join_summary
from tapeline.operators.ranking import latest_by, top_n

BID, ASK = "bid", "ask"
SNAPSHOT_KEY = ("symbol", "update_id")


def on_side(side: str, value: Column | str) -> Column:
    """Return ``value`` for levels on ``side``, and null otherwise."""
    return when(col("side") == side, col(value) if isinstance(value, str) else value)


def best_price_aggs() -> list[Column]:
    """Return the ``best_bid`` and ``best_ask`` aggregates. Each is null if its side is empty."""
    return [
        F.max(on_side(BID, "price")).alias("best_bid"),
        F.min(on_side(ASK, "price")).alias("best_ask"),
    ]


def is_valid_level() -> Column:
    """Check that a row has a non-null snapshot key, a valid side, and a positive price and quantity."""
    has_valid_key = (
        col("symbol").isNotNull()
        & col("update_id").isNotNull()
        & col("side").isin(BID, ASK)
    )
    return has_valid_key & is_positive(col("price")) & is_positive(col("quantity"))


def _filter_captured_levels(raw_levels: DataFrame) -> DataFrame:
    return raw_levels.filter(is_valid_level() & col("captured_at").isNotNull()).select(
        *ORDER_BOOK.row
    )


def _deduplicate_levels(levels: DataFrame) -> DataFrame:
    return latest_by(levels, ORDER_BOOK.natural_key, "id").drop("id")


def get_valid_levels(raw_levels: DataFrame) -> DataFrame:
    """Return complete levels with a positive price and quantity, deduplicated to the most recently loaded row."""
    return _deduplicate_levels(_filter_captured_levels(raw_levels))


def filter_latest_snapshot(levels: DataFrame) -> DataFrame:
    """Keep the levels with the highest ``update_id`` for each symbol."""
    latest_updates = levels.groupBy("symbol").agg(F.max("update_id").alias("update_id"))
    return join_summary(levels, latest_updates, SNAPSHOT_KEY, "left_semi")


def get_current_book(raw_levels: DataFrame) -> DataFrame:
    """Return the valid levels of each symbol's latest snapshot. Older snapshots are dropped before deduplication."""
    return _deduplicate_levels(
        filter_latest_snapshot(_filter_captured_levels(raw_levels))
    )


def get_top_levels(levels: DataFrame, n_levels: int) -> DataFrame:
    """Return the best ``n_levels`` levels per snapshot and side, with their cumulative quantity as ``depth``."""
    partition_cols = [*SNAPSHOT_KEY, "side"]
    price_priority = coalesce(-on_side(BID, "price"), col("price"))
    depth = F.sum("quantity").over(Window.partitionBy(*partition_cols).orderBy("level"))
    return top_n(levels, partition_cols, [price_priority], n_levels, "level").select(
        *partition_cols, "level", "price", "quantity", depth.alias("depth")
    )


def aggregate_snapshot_quotes(levels: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each snapshot's time, best prices, spread, mid price, bid share of quantity and ``extra_aggs``."""
    snapshots = levels.groupBy(*SNAPSHOT_KEY).agg(
        F.min("captured_at").alias("captured_at"),
        *best_price_aggs(),
        (zeroifnull(F.sum(on_side(BID, "quantity"))) / F.sum("quantity")).alias(
            "bid_share"
        ),
        *extra_aggs,
    )
    bid, ask = col("best_bid"), col("best_ask")
    return snapshots.withColumns({"spread": ask - bid, "mid_price": (bid + ask) / 2})
