"""Jobs that sync the store to its relational mirror and reconcile the two."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tapeline.batch.bridge import (
    COPY_METRICS,
    insert_or_ignore,
    quarantine_invalid_rows,
)
from tapeline.catalog import (
    DAILY_TICKER,
    KLINES,
    LATEST_PRICES,
    ORDER_BOOK,
    RECENT_TRADES,
    TABLES,
    TableSpec,
)
from tapeline.operators.envelopes import extract_created_rows
from tapeline.operators.joins import union_per_table, union_all
from tapeline.operators.mirroring import (
    compare_rows,
    count_by_status,
    find_mismatched_ranges,
    deduplicate_by_id,
    build_repair_actions,
    find_rows_to_insert,
)
from tapeline.operators.ranges import (
    compute_covering_ranges,
    get_dense_range,
    in_ranges,
)
from tapeline.operators.sequences import SERIAL_BLOCK_SIZE
from tapeline.parallel import for_each_table, outcomes_to_df
from tapeline.sinks.keyed import KeyedTable
from tapeline.sinks.parquet import AppendTable, create_empty_df, publish
from tapeline.sources.archive import (
    filter_by_topics,
    read_messages,
    read_mirror,
    read_store,
)
from tapeline.workspace import (
    Folder,
    cached,
    materialize,
    resolve_output_folder,
    report,
)


def _get_mirror_table(out: Folder, table: TableSpec) -> AppendTable:
    return AppendTable(out / f"mirror_{table.name}", table.stored)


def _run_sync(
    data_dir: str,
    out: Folder,
    table: TableSpec,
    key: str | None = "id",
    unique: Sequence[str] = (),
) -> dict[str, int]:
    mirror = _get_mirror_table(out, table)
    mirror.append(read_mirror(out.spark, data_dir, table), "seed")
    counts = insert_or_ignore(
        read_store(out.spark, data_dir, table), mirror, key, unique
    )
    report(out, f"sync_{table.name}", **counts)
    return counts


def _sync_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table: TableSpec,
    **constraints,
) -> DataFrame:
    out = resolve_output_folder(spark, out_dir)
    _run_sync(data_dir, out, table, **constraints)
    return _get_mirror_table(out, table).read()


def sync_klines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert stored candles with new ids into a copy of their mirror, and return that copy."""
    return _sync_table(spark, data_dir, out_dir, KLINES)


def sync_order_book(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert stored book levels with new ids into a copy of their mirror, and return that copy."""
    return _sync_table(spark, data_dir, out_dir, ORDER_BOOK)


def sync_daily_ticker(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert stored tickers with new ids into a copy of their mirror, and return that copy."""
    return _sync_table(spark, data_dir, out_dir, DAILY_TICKER)


def sync_recent_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert stored trades with new ids into a copy of their mirror, and return that copy."""
    return _sync_table(spark, data_dir, out_dir, RECENT_TRADES)


def sync_latest_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert stored prices with new ids into a copy of their mirror, and return that copy."""
    return _sync_table(spark, data_dir, out_dir, LATEST_PRICES)


def sync_by_natural_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync trades to a mirror with an additional unique constraint on symbol and trade id, keeping the lowest id."""
    return _sync_table(
        spark, data_dir, out_dir, RECENT_TRADES, unique=RECENT_TRADES.natural_key
    )


def sync_without_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync prices to a mirror with no primary key. Rows never conflict, so every run appends all of them."""
    return _sync_table(spark, data_dir, out_dir, LATEST_PRICES, key=None)


def sync_all_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync all five tables in parallel, with one commit per table, and return each table's counts or error."""
    out = resolve_output_folder(spark, out_dir)
    outcomes = for_each_table(
        spark, lambda table: _run_sync(data_dir, out, table), TABLES
    )
    return outcomes_to_df(spark, outcomes, COPY_METRICS)


def sync_refused_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    required: str = "id,symbol",
) -> DataFrame:
    """Sync each table's stored rows and create events to its mirror, and return the outcome of every row.

    Rows with a null id or ``required`` column are rejected, and rows whose id is already in the mirror
    are ignored. A table that fails is recorded in the report and excluded from the result.
    """
    out = resolve_output_folder(spark, out_dir)
    output_columns = {"id": "bigint", "symbol": "string", "ts_ms": "bigint"}
    outcome_dfs = [
        create_empty_df(
            spark,
            {
                "table_name": "string",
                **output_columns,
                "outcome": "string",
                "reason": "string",
            },
        )
    ]
    order_columns = ["msg_offset", "msg_partition"]
    batch_id = uuid.uuid4().hex
    store_id = when(col("msg_offset").isNull(), col("id"))
    store_id_bounds = F.min(store_id).alias("least_id"), F.max(store_id).alias(
        "greatest_id"
    )

    def sync_and_classify_rows(table: TableSpec) -> dict[str, int]:
        mirror = _get_mirror_table(out, table)
        mirror.append(read_mirror(spark, data_dir, table), "seed")
        create_events = materialize(
            extract_created_rows(
                filter_by_topics(messages, table), table, order_columns
            )
        )
        incoming_df = union_all([read_store(spark, data_dir, table), create_events])
        required_columns = [*required.split(","), "id"]
        observation = Observation()
        valid_df, rejected_df = quarantine_invalid_rows(
            incoming_df,
            required_columns,
            out / "refused" / table.name,
            observation,
            *store_id_bounds,
        )
        metrics = observation.get
        mirror_df = mirror.read()
        store_ranges = get_dense_range(
            metrics["least_id"], metrics["greatest_id"], metrics["rows_read"]
        )
        mirror_ranges = compute_covering_ranges(mirror_df, "id", SERIAL_BLOCK_SIZE)

        store_df, topic_df = (
            valid_df.filter(f"msg_offset IS {null_check}")
            for null_check in ("NULL", "NOT NULL")
        )
        # Stored rows have unique ids and take precedence, so only the create events need a shuffle.
        deduplicated_events = deduplicate_by_id(topic_df, *order_columns)
        new_events = materialize(
            find_rows_to_insert(
                deduplicated_events, store_df, "id", ranges=store_ranges
            )
        )
        to_insert_df = find_rows_to_insert(
            store_df.unionByName(new_events), mirror_df, "id", ranges=mirror_ranges
        )
        counts = {
            "inserted": mirror.append(to_insert_df, batch_id),
            "refused": metrics["refused"],
            "rows_read": metrics["rows_read"],
        }

        # Outside the mirror's id ranges, all stored rows and new events were inserted, so skip comparing those stored rows.
        inserted_df = mirror.read_batch(batch_id).select(*output_columns)
        in_mirror_ranges = in_ranges("id", mirror_ranges)
        candidates_df = union_all([store_df.filter(in_mirror_ranges), topic_df])
        accepted_df = union_all(
            [inserted_df.filter(in_mirror_ranges), new_events.filter(~in_mirror_ranges)]
        )
        ignored_df = candidates_df.select(*output_columns).exceptAll(
            accepted_df.select(*output_columns)
        )
        dfs_by_outcome = {
            "inserted": inserted_df,
            "ignored": ignored_df,
            "refused": rejected_df,
        }
        for outcome, df in dfs_by_outcome.items():
            outcome_dfs.append(
                df.withColumns({"table_name": lit(table.name), "outcome": lit(outcome)})
            )
        return counts | {
            "ignored": counts["rows_read"] - counts["inserted"] - counts["refused"]
        }

    with cached(
        read_messages(spark, data_dir, *TABLES).select(
            "topic", *order_columns, "value"
        ),
        eager=True,
    ) as messages:
        report(
            out,
            "sync_refused_rows",
            tables=for_each_table(spark, sync_and_classify_rows, TABLES),
        )
    return union_all(outcome_dfs).select(*outcome_dfs[0].columns)


def _compare_with_mirror(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> DataFrame:
    return compare_rows(
        read_store(spark, data_dir, table), read_mirror(spark, data_dir, table), "id"
    )


def reconcile_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trades that exist only in the store, exist only in the mirror, or have mismatched column values."""
    symbol = coalesce("store", "mirror")["symbol"].alias("symbol")
    mismatches = _compare_with_mirror(spark, data_dir, RECENT_TRADES).filter(
        col("status") != "equal"
    )
    return mismatches.select("id", symbol, "status", "differing_columns")


def reconcile_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each mirror's matching, mismatched, missing and extra rows relative to the store."""
    return union_per_table(
        lambda table: count_by_status(_compare_with_mirror(spark, data_dir, table))
    )


def reconcile_id_ranges(
    spark: SparkSession, data_dir: str, width: int = 1024
) -> DataFrame:
    """Use checksums to find the id ranges where a mirror differs from the store, without shuffling their rows."""

    def reconcile_table(table: TableSpec) -> DataFrame:
        return find_mismatched_ranges(
            read_store(spark, data_dir, table),
            read_mirror(spark, data_dir, table),
            "id",
            width,
        )

    return union_per_table(reconcile_table)


def repair_mirror_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair a copy of the trade mirror to match the store, writing only the diff, and return the actions applied.

    A sync never updates or deletes rows, so use this job to correct drift.
    """
    out = resolve_output_folder(spark, out_dir)
    mirror = KeyedTable(out / "repaired_mirror", RECENT_TRADES.stored, ["id"])
    mirror.seed(read_mirror(spark, data_dir, RECENT_TRADES))
    comparison_df = compare_rows(
        read_store(spark, data_dir, RECENT_TRADES), mirror.read(), "id"
    )
    repairs = publish(build_repair_actions(comparison_df, "id"), out / "repairs")
    mirror.upsert(repairs, deleted=col("action") == "delete")
    return repairs.select("id", "action")
