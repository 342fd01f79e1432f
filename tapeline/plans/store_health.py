"""Store health jobs: data quality checks, compaction, and gap detection for polled data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, size, unix_date

from tapeline.batch.archiving import capture_date, move_old_rows
from tapeline.catalog import (
    DAILY_TICKER,
    KLINES,
    LATEST_PRICES,
    RECENT_TRADES,
    TABLES,
    TableSpec,
)
from tapeline.functions.epochs import HOUR, SECOND, from_micros, with_timestamps
from tapeline.operators.candles import (
    PRICE_COLUMNS,
    reconcile_tickers_with_candles,
    find_missing_ranges,
    get_valid_candles,
)
from tapeline.operators.joins import union_per_table
from tapeline.operators.quality import (
    any_null,
    compute_freshness,
    clean_rows,
    find_unnormalized_symbols,
    deduplicate_by_natural_key,
    count_quality_issues,
)
from tapeline.operators.sequences import find_gaps, sessionize
from tapeline.operators.trades import (
    compute_candle_coverage,
    estimate_distinct_trades,
    get_valid_trades,
)
from tapeline.parallel import run_in_parallel
from tapeline.sinks.parquet import AppendTable, SnapshotTable, publish
from tapeline.sources.archive import read_store
from tapeline.workspace import resolve_output_folder, report


def store_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with nulls, invalid prices, wrong timestamp units or duplicate keys in each store table."""
    return union_per_table(
        lambda table: count_quality_issues(read_store(spark, data_dir, table), table)
    )


def symbol_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List symbols stored in lowercase or with spaces, which downstream views treat as separate markets."""
    return union_per_table(
        lambda table: find_unnormalized_symbols(read_store(spark, data_dir, table))
    )


def mend_store_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write cleaned versions of rows with an unnormalized symbol or side, or a timestamp in milliseconds.

    Only corrected rows are written, ready to be upserted by id. Returns their count per table and column.
    """
    output_folder = resolve_output_folder(spark, out_dir)

    def clean_table(table: TableSpec) -> DataFrame:
        cleaned_df = clean_rows(read_store(spark, data_dir, table), table)
        return publish(
            cleaned_df.filter(size("mended_columns") > 0),
            output_folder / f"{table.name}_mended",
        )

    cleaned_dfs = dict(
        zip(TABLES, run_in_parallel(spark, clean_table, TABLES), strict=True)
    )
    corrections_df = union_per_table(
        lambda table: cleaned_dfs[table].select(
            explode("mended_columns").alias("column_name")
        )
    )
    return corrections_df.groupBy("table_name", "column_name").agg(
        count("*").alias("mended_rows")
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's lag behind the latest row of each table, to detect symbols no longer polled."""
    return union_per_table(
        lambda table: compute_freshness(read_store(spark, data_dir, table), table)
    )


def _compact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table: TableSpec,
    watched: Sequence[str] = (),
) -> DataFrame:
    output_folder = resolve_output_folder(spark, out_dir)
    store_df = read_store(spark, data_dir, table)
    publish(
        store_df.filter(any_null(table.natural_key)),
        output_folder / f"{table.name}_without_key",
    )
    return publish(
        deduplicate_by_natural_key(store_df, table, watched),
        output_folder / f"{table.name}_compacted",
    )


def dedupe_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate trades, keeping the latest load of each, and quarantine rows missing a symbol or trade id."""
    return _compact(spark, data_dir, out_dir, RECENT_TRADES)


def dedupe_klines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate candles, keeping the latest version of each, and flag those whose values were revised."""
    return _compact(
        spark,
        data_dir,
        out_dir,
        KLINES,
        watched=[*PRICE_COLUMNS, "volume", "num_trades"],
    )


def archive_old_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retention_days: int = 2,
) -> DataFrame:
    """Move rows past the retention period from copies of the store tables to an archive partitioned by day.

    Retention is measured from the latest capture date. Returns each row's resulting location in ``place``.
    The job is idempotent: a rerun completes an interrupted run and otherwise moves nothing.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    days_df = union_per_table(
        lambda table: read_store(spark, data_dir, table).select(
            unix_date(capture_date()).alias("day")
        )
    )
    cutoff = (days_df.agg(F.max("day")).first()[0] or 0) - retention_days

    def archive_table(table: TableSpec) -> DataFrame:
        store = SnapshotTable(output_folder / "store" / table.name, table.stored)
        archive = AppendTable(
            output_folder / "archive" / table.name,
            table.stored | {"capture_day": "date"},
            "capture_day",
        )
        counts = move_old_rows(
            read_store(spark, data_dir, table), store, archive, cutoff
        )
        report(output_folder, f"archive_{table.name}", **counts)
        retained_df = store.read().withColumns(
            {"capture_day": capture_date(), "place": lit("store")}
        )
        return retained_df.union(archive.read().withColumn("place", lit("archive")))

    location_dfs = dict(
        zip(TABLES, run_in_parallel(spark, archive_table, TABLES), strict=True)
    )
    return union_per_table(
        lambda table: location_dfs[table].select(
            "id", "symbol", "ts_ms", "capture_day", "place"
        )
    )


def feed_sessions(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 6
) -> DataFrame:
    """Sessionize each symbol's price polls to report feed outages and their duration."""
    polls_df = read_store(spark, data_dir, LATEST_PRICES).filter(
        ~any_null(LATEST_PRICES.natural_key)
    )
    return sessionize(polls_df, ["symbol"], "time", max_gap_hours * HOUR).select(
        "symbol",
        from_micros("started").alias("started_at"),
        from_micros("ended").alias("ended_at"),
        col("events").alias("polls"),
        (col("pause") / SECOND).alias("outage_seconds"),
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trade id ranges that polling missed, as input for a backfill."""
    trades_df = deduplicate_by_natural_key(
        read_store(spark, data_dir, RECENT_TRADES), RECENT_TRADES
    )
    return with_timestamps(
        find_gaps(trades_df, ["symbol"], "trade_id", "time"),
        "time_before",
        "time_after",
    )


def klines_backfill_requests(
    spark: SparkSession, data_dir: str, per_request: int = 1000
) -> DataFrame:
    """List the requests needed to backfill missing or invalid candles within each symbol's series."""
    missing_ranges_df = find_missing_ranges(
        get_valid_candles(read_store(spark, data_dir, KLINES)), per_request
    )
    return with_timestamps(missing_ranges_df, "first_open_time", "last_open_time")


def ticker_candle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each polled 24-hour ticker's price range contains the prices of the candles in its window."""
    tickers_df = read_store(spark, data_dir, DAILY_TICKER)
    reconciled_df = reconcile_tickers_with_candles(
        tickers_df, get_valid_candles(read_store(spark, data_dir, KLINES))
    )
    return with_timestamps(reconciled_df, "close_time").select(
        "id",
        "symbol",
        "close_time",
        "candles",
        "candle_high",
        "candle_low",
        "candle_volume",
        "encloses",
    )


def trade_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile polled trades with the exchange's candles, reporting volume coverage and out-of-range prices."""
    trades_df = get_valid_trades(read_store(spark, data_dir, RECENT_TRADES))
    return compute_candle_coverage(
        trades_df, get_valid_candles(read_store(spark, data_dir, KLINES))
    )


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trades per symbol, daily and overall, to track the overlap between polls."""
    return estimate_distinct_trades(read_store(spark, data_dir, RECENT_TRADES))
