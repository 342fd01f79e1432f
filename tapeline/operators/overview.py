"""Latest metrics for each symbol, combined from all five store tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tapeline.catalog import (
    DAILY_TICKER,
    KLINES,
    LATEST_PRICES,
    ORDER_BOOK,
    RECENT_TRADES,
    TableSpec,
)
from tapeline.functions.numbers import is_positive, positive_or_null
from tapeline.operators.books import ASK, BID, on_side
from tapeline.operators.joins import union_all
from tapeline.operators.quality import numeric_column
from tapeline.operators.ranking import latest_by

# For each table, the metrics read from a symbol's latest row, mapped to their source columns.
_METRICS_BY_TABLE = {
    LATEST_PRICES: {"quoted_price": "price"},
    RECENT_TRADES: {"trade_price": "price"},
    KLINES: {"candle_close": "close_price"},
    DAILY_TICKER: {
        "high_24h": "high_price",
        "low_24h": "low_price",
        "last_24h": "last_price",
    },
}


def get_latest_prices(stored_prices: DataFrame) -> DataFrame:
    """Return the latest positive price for each symbol, breaking ties by the most recently loaded row."""
    prices = stored_prices.select(
        "symbol", "id", numeric_column(LATEST_PRICES, "price").alias("price"), "time"
    )
    valid_prices = prices.filter(
        col("symbol").isNotNull() & col("time").isNotNull() & is_positive(col("price"))
    )
    return latest_by(
        valid_prices.withColumn("_recency", struct("time", "id")),
        ["symbol"],
        "_recency",
    ).drop("_recency")


def _get_latest_metrics(df: DataFrame, table: TableSpec) -> DataFrame:
    metrics = _METRICS_BY_TABLE[table]
    with_recency = df.select(
        "symbol", *metrics.values(), struct(table.event_time, "id").alias("_recency")
    )
    return latest_by(with_recency, ["symbol"], "_recency").select(
        "symbol",
        *[
            positive_or_null(numeric_column(table, column)).alias(name)
            for name, column in metrics.items()
        ]
    )


def _get_latest_quotes(levels: DataFrame) -> DataFrame:
    price = when(col("update_id").isNotNull(), positive_or_null(col("price")))
    # Taking the max of the struct selects the latest snapshot, then prefers any price in it over null.
    return levels.groupBy("symbol").agg(
        F.max(struct("update_id", on_side(BID, price).alias("price")))["price"].alias(
            "best_bid"
        ),
        (
            -F.max(struct("update_id", on_side(ASK, -price).alias("price")))["price"]
        ).alias("best_ask"),
    )


def build_symbol_overview(store: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per symbol found in any table. ``store`` maps table names to DataFrames.

    A metric that is missing or non-positive in the latest row is null, with no fallback to older rows.
    """
    metric_dfs = [
        _get_latest_metrics(store[table.name], table) for table in _METRICS_BY_TABLE
    ]
    metrics = union_all(
        [*metric_dfs, _get_latest_quotes(store[ORDER_BOOK.name])]
    ).filter(col("symbol").isNotNull())
    return metrics.groupBy("symbol").agg(
        *[F.max(name).alias(name) for name in metrics.columns[1:]]
    )
