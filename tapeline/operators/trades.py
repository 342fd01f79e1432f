"""Trade aggregations and metrics. Times stay in epoch microseconds until the final projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_add,
    try_divide,
    zeroifnull,
)

from tapeline.catalog import RECENT_TRADES, Columns
from tapeline.functions.epochs import (
    DAY,
    HALF_HOUR,
    MILLISECOND,
    from_micros,
    period_start,
    utc_date,
)
from tapeline.functions.numbers import is_positive
from tapeline.operators.joins import as_of_join, join_summary
from tapeline.operators.quantiles import estimate_percentiles
from tapeline.operators.ranking import latest_by
from tapeline.operators.sequences import MAX, MIN, SUM

TRADE_COLUMNS: Columns = {
    name: dtype for name, dtype in RECENT_TRADES.row.items() if name != "id"
}

# The fields of a trade summary, each mapped to the aggregate that merges it across summaries.
SUMMARY_AGGREGATES = {
    "first": MIN,
    "last": MAX,
    "high": MAX,
    "low": MIN,
    "volume": SUM,
    "turnover": SUM,
    "trades": SUM,
}

# Sketches with 2^14 entries are exact up to that many trades, with about 0.8% relative error beyond that.
_SKETCH_BITS = 14


def is_valid_trade() -> Column:
    """Return a predicate for rows with a symbol, a trade id, a time, and a positive price and quantity."""
    has_required_fields = (
        col("symbol").isNotNull()
        & col("trade_id").isNotNull()
        & col("time").isNotNull()
    )
    return has_required_fields & is_positive(col("price")) & is_positive(col("qty"))


def get_valid_trades(store_df: DataFrame) -> DataFrame:
    """Filter to valid trades and deduplicate them, keeping the last loaded row. Every row must have an ``id``."""
    return latest_by(
        store_df.filter(is_valid_trade()).select("id", *TRADE_COLUMNS),
        ["symbol", "trade_id"],
        "id",
    ).drop("id")


def single_trade_summary() -> dict[str, Column]:
    """Return the summary field expressions for a single trade."""
    price = col("price")
    qty = col("qty")
    tick = struct("time", "trade_id", "price")
    return dict(
        first=tick,
        last=tick,
        high=price,
        low=price,
        volume=qty,
        turnover=price * qty,
        trades=lit(1),
    )


def summarize_trades() -> list[Column]:
    """Return the expressions that aggregate trades into a summary."""
    return [
        SUMMARY_AGGREGATES[name].aggregate(expr).alias(name)
        for name, expr in single_trade_summary().items()
    ]


def merge_summaries() -> list[Column]:
    """Return the aggregate expressions that merge partial summaries."""
    return [
        aggregator.aggregate(name).alias(name)
        for name, aggregator in SUMMARY_AGGREGATES.items()
    ]


def candle_metrics() -> list[Column]:
    """Return the open, high, low, close and volume (OHLCV) columns of a summary."""
    return [
        col("first.price").alias("open_price"),
        col("high").alias("high_price"),
        col("low").alias("low_price"),
        col("last.price").alias("close_price"),
        col("volume"),
    ]


def ticker_metrics() -> list[Column]:
    """Return the columns that map a summary to the 24-hour ticker schema."""
    return [
        col("first.price").alias("open_price"),
        col("high").alias("high_price"),
        col("low").alias("low_price"),
        col("last.price").alias("last_price"),
        col("volume"),
        col("turnover").alias("quote_volume"),
        col("first.trade_id").alias("first_id"),
        col("last.trade_id").alias("last_id"),
        col("trades").alias("count"),
    ]


def build_candles(trades: DataFrame, interval: int = HALF_HOUR) -> DataFrame:
    """Build one candle for each symbol and interval with at least one trade."""
    summaries = trades.groupBy(
        period_start(col("time"), interval).alias("start"), "symbol"
    ).agg(*summarize_trades())
    return summaries.select(
        "symbol",
        from_micros("start").alias("open_time"),
        *candle_metrics(),
        from_micros(try_add("start", lit(interval - MILLISECOND))).alias("close_time"),
        col("trades").alias("num_trades"),
    )


def compute_daily_summary(trades: DataFrame) -> DataFrame:
    """Compute trade count, volume, turnover and volume-weighted average price (VWAP) per symbol and UTC day."""
    daily_summary = trades.groupBy("symbol", utc_date("time").alias("trade_day")).agg(
        count("*").alias("trades"),
        F.sum("qty").alias("volume"),
        F.sum(col("price") * col("qty")).alias("quote_volume"),
    )
    return daily_summary.withColumn("vwap", col("quote_volume") / col("volume"))


def with_market_share(daily_summary: DataFrame) -> DataFrame:
    """Add each symbol's share of the day's total turnover to a daily summary."""
    market_totals = daily_summary.groupBy("trade_day").agg(
        F.sum("quote_volume").alias("_market")
    )
    return join_summary(daily_summary, market_totals, ["trade_day"]).select(
        *daily_summary.columns,
        try_divide("quote_volume", "_market").alias("market_share"),
    )


def compute_candle_coverage(trades: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute each 30-minute candle's volume coverage by ``trades`` and count the trades outside its price range."""
    join_keys = ["symbol", "open_time"]
    windowed_trades = trades.withColumn(
        "open_time", period_start(col("time"), HALF_HOUR)
    )
    polled_stats = (
        join_summary(
            windowed_trades,
            candles.select(*join_keys, "low_price", "high_price"),
            join_keys,
        )
        .groupBy(*join_keys)
        .agg(
            count("*").alias("polled_trades"),
            F.sum("qty").alias("polled_volume"),
            count_if(~col("price").between(col("low_price"), col("high_price"))).alias(
                "outside_range"
            ),
        )
    )
    metric_columns = polled_stats.columns[len(join_keys) :]
    return (
        candles.join(polled_stats, join_keys, "left")
        .withColumns({name: zeroifnull(name) for name in metric_columns})
        .select(
            "symbol",
            from_micros("open_time").alias("open_time"),
            "num_trades",
            *metric_columns,
            try_divide("polled_volume", "volume").alias("coverage"),
        )
    )


def with_quotes(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join each trade to the best bid and ask of its symbol's latest book snapshot, with no staleness limit."""
    quotes = snapshots.select(
        "symbol", col("captured_at").alias("time"), "update_id", "best_bid", "best_ask"
    )
    return as_of_join(trades, quotes, ["symbol"], "time", "quote").select(
        "symbol",
        "trade_id",
        "price",
        from_micros("time").alias("time"),
        "quote.update_id",
        from_micros("quote.time").alias("quote_time"),
        "quote.best_bid",
        "quote.best_ask",
    )


def estimate_size_percentiles(trades: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of notional value (price times quantity) per symbol."""
    notional = col("price") * col("qty")
    return trades.groupBy("symbol").agg(
        count("*").alias("trades"),
        F.max(notional).alias("max_value"),
        *estimate_percentiles(notional, p50=0.5, p90=0.9, p99=0.99),
    )


def estimate_distinct_trades(store_df: DataFrame) -> DataFrame:
    """Count stored rows and estimate distinct trades for each symbol, per UTC day and overall (period 'all').

    The trades are scanned once, and only one sketch per symbol and day is shuffled. A theta sketch
    depends only on the set of ids, so reloading a trade does not change the estimate.
    """
    daily_sketches = (
        store_df.dropna(subset=["symbol", "trade_id", "time"])
        .groupBy("symbol", period_start(col("time"), DAY).alias("day"))
        .agg(
            count("*").alias("stored_rows"),
            theta_sketch_agg("trade_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    periods = array(utc_date("day").cast("string"), lit("all"))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("symbol", "period")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "distinct_trades"
            ),
        )
    )
