"""Extract jobs that load landed API responses into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from tapeline.batch.loads import LOAD_METRICS, feed_table, load_responses
from tapeline.catalog import KLINES
from tapeline.functions.epochs import to_micros
from tapeline.operators.envelopes import cast_columns
from tapeline.operators.payloads import (
    DEPTH_FEED,
    FEEDS,
    KLINES_FEED,
    PRICE_FEED,
    REJECT_COLUMNS,
    TICKER_FEED,
    TRADES_FEED,
    Feed,
    is_successful,
    filter_by_feeds,
    get_rejected_responses,
    summarize_hourly_requests,
    extract_feed_rows,
    parse_responses,
    summarize_runs,
)
from tapeline.operators.quality import deduplicate_by_natural_key
from tapeline.parallel import Outcome, outcomes_to_df
from tapeline.sinks.keyed import KeyedTable
from tapeline.sinks.parquet import AppendTable, publish
from tapeline.sources.archive import read_responses, read_store, stream_responses
from tapeline.streaming.landing import ResponseLoader
from tapeline.streaming.runner import Streams
from tapeline.workspace import Folder, resolve_output_folder, report


def _load(data_dir: str, out: Folder, *feeds: Feed) -> list[Outcome]:
    sinks = {feed: feed_table(out, feed) for feed in feeds}
    rejects_sink = AppendTable(out / "rejects", REJECT_COLUMNS)
    *outcomes, rejects_outcome = load_responses(
        read_responses(out.spark, data_dir), sinks, rejects_sink
    )
    report(out, "load", tables=outcomes, rejects=rejects_outcome)
    return outcomes


def _load_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: Feed
) -> DataFrame:
    out = resolve_output_folder(spark, out_dir)
    [outcome] = _load(data_dir, out, feed)
    if outcome["error"]:
        raise RuntimeError(f"could not write {feed.name}: {outcome['error']}")
    return feed_table(out, feed).read().select(*feed.columns)


def load_latest_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each returned price to ``latest_prices``, with the requested symbol and the capture time."""
    return _load_feed(spark, data_dir, out_dir, PRICE_FEED)


def load_daily_ticker(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each complete 24-hour ticker to ``daily_ticker``, with typed snake_case columns.

    Supports schema evolution: fields added by the exchange become new columns.
    """
    return _load_feed(spark, data_dir, out_dir, TICKER_FEED)


def load_klines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append every valid polled candle to ``klines``, including open candles and duplicates."""
    return _load_feed(spark, data_dir, out_dir, KLINES_FEED)


def load_recent_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append every valid polled trade to ``recent_trades``, including duplicates from overlapping polls."""
    return _load_feed(spark, data_dir, out_dir, TRADES_FEED)


def load_order_book(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append every valid bid and ask level to ``order_book``, with no depth limit."""
    return _load_feed(spark, data_dir, out_dir, DEPTH_FEED)


def load_all_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all five tables in a single scan, and return each table's counts and its error if it failed."""
    return outcomes_to_df(
        spark,
        _load(data_dir, resolve_output_folder(spark, out_dir), *FEEDS),
        LOAD_METRICS,
    )


def load_new_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load the responses landed since the last run, and return the ledger of rows per response.

    Each response is loaded exactly once, even if the job is interrupted or the response is redelivered.
    A table that cannot be written is recorded in the report and backfilled in a later run.
    """
    out = resolve_output_folder(spark, out_dir)
    loader = ResponseLoader(
        out, {feed: feed_table(out, feed, response_id="bigint") for feed in FEEDS}
    )
    with Streams(out) as streams:
        loader.start(streams, stream_responses(spark, data_dir))
    report(out, "load", tables=loader.outcomes())
    return loader.ledger.read()


def failed_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the requests that timed out or were rejected, with the exchange's full response."""
    failed_df = read_responses(spark, data_dir).filter(~is_successful()).distinct()
    return publish(failed_df, resolve_output_folder(spark, out_dir) / "failed_requests")


def payload_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine successful responses that have a malformed body or invalid entries."""
    rejects = get_rejected_responses(
        parse_responses(read_responses(spark, data_dir).filter(is_successful()), *FEEDS)
    ).distinct()
    return publish(
        rejects, resolve_output_folder(spark, out_dir) / "payload_rejects"
    ).select(
        "response_id", "endpoint", "symbol", "reason", "bad_entries", "good_entries"
    )


def extract_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols and endpoints without a successful response in each polling run."""
    return summarize_runs(read_responses(spark, data_dir))


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each endpoint's hourly failures by cause, to distinguish rate limiting from outages."""
    return summarize_hourly_requests(read_responses(spark, data_dir))


def merge_polled_klines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert polled candles into the stored candles, so that those first polled while open get their latest values."""
    columns = KLINES_FEED.columns | {"origin": "string"}
    candles = KeyedTable(
        resolve_output_folder(spark, out_dir) / "candles", columns, KLINES.natural_key
    )
    store_df = cast_columns(
        deduplicate_by_natural_key(read_store(spark, data_dir, KLINES), KLINES),
        KLINES,
        "us",
    )
    candles.seed(store_df.withColumn("origin", lit("stored")))

    parsed_df = parse_responses(
        filter_by_feeds(read_responses(spark, data_dir), KLINES_FEED), KLINES_FEED
    )
    polled_df = extract_feed_rows(
        parsed_df, KLINES_FEED, keep=["captured_at", "response_id", "place"]
    )
    poll_order = array(to_micros(col("captured_at")), "response_id", "place")
    candles.upsert(polled_df.withColumn("origin", lit("polled")), version=poll_order)
    return candles.read()
