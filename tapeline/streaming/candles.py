"""Candles and 24-hour tickers, updated incrementally from a stream of trades.

Redelivered trades must be deduplicated to avoid double counting. When lateness is bounded,
deduplication can use Spark state with a watermark. When arbitrarily late trades are accepted,
that state would grow without bound, so processed trades are tracked in a table instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    try_add,
    try_subtract,
    window,
)

from tapeline.functions.epochs import (
    DAY,
    HALF_HOUR,
    HOUR,
    from_micros,
    period_start,
    to_micros,
)
from tapeline.operators.ranges import build_range_filter
from tapeline.operators.trades import (
    TRADE_COLUMNS,
    candle_metrics,
    merge_summaries,
    summarize_trades,
    ticker_metrics,
)
from tapeline.sinks.journal import Journal
from tapeline.sinks.keyed import KeyedTable
from tapeline.sinks.parquet import AppendTable, create_empty_df
from tapeline.sinks.searched import SortedRunTable
from tapeline.sinks.unseen import append_unseen
from tapeline.streaming.runner import Streams
from tapeline.workspace import Folder, cached

_PERIOD_KEYS = ["symbol", "start"]


def _summarize_by_period(trades: DataFrame, length: int, *extra_keys: str) -> DataFrame:
    """Aggregate trades by symbol and tumbling window of ``length``, with the window start in ``start``."""
    return trades.groupBy(
        "symbol", period_start(col("time"), length).alias("start"), *extra_keys
    ).agg(*summarize_trades())


class _PeriodSummaries:
    """Maintains a ``table`` of deduplicated trade summaries per symbol and period, with no lateness limit."""

    def __init__(self, folder: Folder, length: int):
        self._length = length
        self.counted = SortedRunTable(folder / "counted_trades", TRADE_COLUMNS, "time")
        columns = dict(
            _summarize_by_period(
                create_empty_df(folder.spark, TRADE_COLUMNS), length
            ).dtypes
        )
        self.table = KeyedTable(
            folder / "summaries", columns, _PERIOD_KEYS, sort_by="start"
        )

    def add(self, trades: DataFrame, batch_id: str) -> DataFrame:
        """Merge previously unseen ``trades`` into the summaries and return the summaries that changed.

        Idempotent: a batch replayed after a crash finds its rows in each table and returns the same result.
        """
        append_unseen(self.counted, trades, batch_id, HOUR)
        summaries = _summarize_by_period(
            self.counted.read_batch(batch_id), self._length
        )
        if self.table.folder.exists():
            summaries = self._with_earlier_trades(summaries)
        self.table.upsert(summaries, batch_id)
        return self.table.read_batch(batch_id)

    def _with_earlier_trades(self, new_summaries: DataFrame) -> DataFrame:
        range_filter = build_range_filter(new_summaries, "start", DAY)
        stored_summaries = self.table.read(
            lambda df: df.filter(range_filter).join(
                new_summaries, _PERIOD_KEYS, "left_semi"
            )
        )
        return (
            new_summaries.unionByName(stored_summaries)
            .groupBy(*_PERIOD_KEYS)
            .agg(*merge_summaries())
        )


def _to_candles(summaries: DataFrame) -> DataFrame:
    open_time = from_micros("start").alias("open_time")
    num_trades = col("trades").alias("num_trades")
    return summaries.select("symbol", open_time, *candle_metrics(), num_trades)


def _with_half_hour_window(trades: DataFrame, lateness: int) -> DataFrame:
    """Add a half-hour ``window`` whose state is evicted once event time reaches ``lateness`` past its end."""
    watermarked = trades.withColumn("at", timestamp_micros("time")).withWatermark(
        "at", f"{lateness} microseconds"
    )
    # Replace the event-time column with the window so a trade's state cannot expire before its window does.
    return watermarked.select(window("at", f"{HALF_HOUR} microseconds"), *TRADE_COLUMNS)


def start_live_candles(
    streams: Streams, trades: DataFrame, lateness: int | None = None
) -> KeyedTable:
    """Maintain a table of half-hour candles, upserting a candle whenever one of its trades arrives.

    If set, ``lateness`` is the watermark delay: a candle stops accepting trades once the watermark passes its end.
    """
    columns = dict(_to_candles(_summarize_by_period(trades, HALF_HOUR)).dtypes)
    table = KeyedTable(
        streams.folder / "live_candles", columns, ["symbol", "open_time"]
    )
    if lateness is not None:
        deduped_trades = _with_half_hour_window(trades, lateness).dropDuplicates()
        streams.upsert(
            "live_candles",
            _to_candles(_summarize_by_period(deduped_trades, HALF_HOUR, "window")),
            table,
        )
        return table

    summaries = _PeriodSummaries(streams.folder / "half_hours", HALF_HOUR)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.upsert(_to_candles(summaries.add(batch_df, batch_id)), batch_id)

    streams.each_batch("live_candles", trades, write_batch, table.has_batch)
    return table


def _is_on_time(lateness: int) -> Column:
    arrival_time = to_micros(col("msg_time"))
    return col("time").between(arrival_time - lateness, arrival_time)


def final_candles(
    streams: Streams, trades: DataFrame, lateness: int = HOUR
) -> AppendTable:
    """Append each half-hour candle exactly once, when event time reaches ``lateness`` past its end.

    ``trades`` must include ``msg_time``. Batches may arrive in any order: they only update the half-hour
    summaries, and candles are finalized once the stream has caught up. Late and future-dated trades
    (event time after arrival time) go to ``late_trades``, so one bad timestamp cannot finalize every
    candle. Trades whose file lands after their candle was finalized also go to ``late_trades``.
    """
    summaries = _PeriodSummaries(streams.folder / "open_half_hours", HALF_HOUR)
    table = AppendTable(
        streams.folder / "final_candles",
        dict(_to_candles(_summarize_by_period(trades, HALF_HOUR)).dtypes),
    )
    late_table = AppendTable(streams.folder / "late_trades", dict(trades.dtypes))
    finalized_ranges = Journal(streams.folder / "closed_half_hours")

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            on_time_trades, late_trades = batch_df.filter(
                _is_on_time(lateness)
            ), batch_df.filter(~_is_on_time(lateness))
            summaries.add(on_time_trades, batch_id)
            if last_range := finalized_ranges.last():
                missed_trades = summaries.counted.read_batch(batch_id).filter(
                    col("time") < last_range["until"]
                )
                late_trades = late_trades.unionByName(
                    on_time_trades.join(missed_trades, list(TRADE_COLUMNS), "left_semi")
                )
            late_table.append(late_trades, batch_id)

    def read_summaries_since(since: int) -> DataFrame:
        return summaries.table.read(lambda df: df.filter(col("start") >= since))

    def emit_finalized_candles() -> None:
        if (last_range := finalized_ranges.last()) and not table.has_batch(
            batch_id := f"until-{last_range['until']}"
        ):
            table.append(
                _to_candles(
                    read_summaries_since(last_range["since"]).filter(
                        col("start") < last_range["until"]
                    )
                ),
                batch_id,
            )

    def finalize_candles() -> None:
        since = (finalized_ranges.last() or {"until": -(2**63)})["until"]
        [until] = (
            read_summaries_since(since)
            .agg(period_start(F.max("last.time") - lateness, HALF_HOUR))
            .first()
        )
        if until is not None and until > since:
            finalized_ranges.add({"since": since, "until": until})
            emit_finalized_candles()

    # An interrupted run may have recorded a finalized range without writing its candles.
    emit_finalized_candles()
    streams.each_batch(
        "final_candles",
        trades,
        write_batch,
        late_table.has_batch,
        caught_up=finalize_candles,
    )
    return table


def _explode_windows(hourly_summaries: DataFrame) -> DataFrame:
    """Explode each hourly summary into one row per 24-hour sliding window that contains it."""
    exploded = hourly_summaries.withColumn(
        "_offset", explode(sequence(lit(0), lit(DAY - HOUR), lit(HOUR)))
    )
    return exploded.withColumn("opens", try_subtract("start", "_offset"))


def _aggregate_tickers(windowed_summaries: DataFrame) -> DataFrame:
    return (
        windowed_summaries.groupBy("symbol", "opens")
        .agg(*merge_summaries())
        .select(
            "symbol",
            from_micros("opens").alias("open_time"),
            from_micros(try_add("opens", lit(DAY))).alias("close_time"),
            *ticker_metrics(),
        )
    )


def start_sliding_tickers(streams: Streams, trades: DataFrame) -> KeyedTable:
    """Maintain a table of tickers over 24-hour sliding windows that start on every hour.

    Trades are pre-aggregated by hour. The windows affected by a batch are then recomputed from the
    hourly summaries, which avoids exploding every trade into 24 windows.
    """
    hourly_summaries = _PeriodSummaries(streams.folder / "hours", HOUR)
    columns = dict(
        _aggregate_tickers(_explode_windows(_summarize_by_period(trades, HOUR))).dtypes
    )
    table = KeyedTable(
        streams.folder / "sliding_tickers", columns, ["symbol", "open_time"]
    )

    def read_affected_windows(updates: DataFrame) -> DataFrame:
        range_filter = build_range_filter(updates, "start", DAY, before=DAY, after=DAY)
        candidates = _explode_windows(
            hourly_summaries.table.read(lambda df: df.filter(range_filter))
        )
        affected_keys = _explode_windows(updates).select("symbol", "opens").distinct()
        return candidates.join(affected_keys, ["symbol", "opens"], "left_semi")

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        is_first_batch = not hourly_summaries.table.folder.exists()
        updates = hourly_summaries.add(batch_df, batch_id)
        table.upsert(
            _aggregate_tickers(
                _explode_windows(updates)
                if is_first_batch
                else read_affected_windows(updates)
            ),
            batch_id,
        )

    streams.each_batch("sliding_tickers", trades, write_batch, table.has_batch)
    return table
