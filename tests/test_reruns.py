"""Tests for job side outputs and for rerunning jobs against their existing output."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapeline.catalog import RECENT_TRADES
from tapeline.functions.epochs import with_timestamps
from tapeline.operators.mirroring import compare_rows, count_by_status
from tapeline.operators.payloads import FEEDS
from tapeline.plans import end_to_end, mirror, store_health, topic_health
from tapeline.sinks.keyed import KeyedTable
from tapeline.sources.archive import read_messages, read_store
from tests.compare import (
    assert_matches_sql,
    read_reports,
    collect_sorted,
    fetch_sql_rows,
)
from tests.made_up import (
    MIDNIGHT,
    TABLE_COLUMNS,
    generate_edge_case_tables,
    write_tables,
)


def test_sync_without_key_appends_all_rows_on_every_run(spark, odd_dir, folder):
    first_count, second_count = (
        mirror.sync_without_key(spark, odd_dir, folder.path).count() for _ in range(2)
    )
    assert (
        second_count - first_count
        == read_reports(folder.path, "sync_latest_prices")[1]["rows_read"]
        > 0
    )


def test_rerun_syncs_previously_failed_table(spark, tmp_path, folder):
    def run_sync() -> dict[str, tuple]:
        outcomes = mirror.sync_all_tables(spark, str(tmp_path), folder.path).collect()
        return {
            row.table_name: (row.inserted > 0, row.error is not None)
            for row in outcomes
        }

    tables = generate_edge_case_tables()
    missing_tables = {"klines": tables.pop("klines")}
    write_tables(tmp_path, tables)
    first_run = run_sync()
    assert first_run.pop("klines") == (False, True) and set(first_run.values()) == {
        (True, False)
    }
    write_tables(tmp_path, missing_tables)
    second_run = run_sync()
    assert second_run.pop("klines") == (True, False) and set(second_run.values()) == {
        (False, False)
    }


def test_repaired_mirror_matches_store(spark, odd_dir, folder):
    assert not mirror.repair_mirror_trades(spark, odd_dir, folder.path).isEmpty()
    repaired_df = KeyedTable(
        folder / "repaired_mirror", RECENT_TRADES.stored, ["id"]
    ).read()
    assert (
        count_by_status(
            compare_rows(read_store(spark, odd_dir, RECENT_TRADES), repaired_df, "id")
        )
        .first()
        .in_sync
    )
    assert mirror.repair_mirror_trades(spark, odd_dir, folder.path).isEmpty()


def test_deduplication_accounts_for_every_input_row(spark, odd_dir, folder):
    keyed_count = (
        store_health.dedupe_trades(spark, odd_dir, folder.path)
        .agg(F.sum("copies"))
        .first()[0]
    )
    missing_key_count = spark.read.parquet(
        (folder / "recent_trades_without_key").path
    ).count()
    assert (
        missing_key_count > 0
        and keyed_count + missing_key_count
        == read_store(spark, odd_dir, RECENT_TRADES).count()
    )


def test_store_repair_writes_only_changed_rows(spark, tmp_path, folder):
    clean_row = {
        "id": 1,
        "symbol": "HOT",
        "side": "ask",
        "price": -1.0,
        "captured_at": MIDNIGHT,
    }
    repairable_row = clean_row | {
        "id": 2,
        "symbol": "hot ",
        "side": "SELL",
        "captured_at": MIDNIGHT // 1000,
    }
    unrepairable_row = {"id": 3, "side": "middle", "captured_at": 5}
    tables = dict.fromkeys(TABLE_COLUMNS, []) | {
        "order_book": [clean_row, repairable_row, unrepairable_row]
    }
    store_health.mend_store_tables(spark, write_tables(tmp_path, tables), folder.path)
    [written_row] = (
        spark.read.parquet((folder / "order_book_mended").path)
        .select(*clean_row)
        .collect()
    )
    assert written_row.asDict() == clean_row | {"id": 2}


def test_quarantine_preserves_raw_messages(spark, odd_dir, folder):
    rejected_count = topic_health.change_rejects(spark, odd_dir, folder.path).count()
    archive_df = read_messages(spark, odd_dir)
    quarantined_df = spark.read.parquet((folder / "change_rejects").path).select(
        *archive_df.columns
    )
    assert quarantined_df.intersect(archive_df).count() == rejected_count > 0


def test_polled_trades_are_mirrored_exactly_once_across_runs(spark, tmp_path, folder):
    responses = generate_edge_case_tables()["api_responses"]
    for batch in (responses[:300], responses[300:], []):
        data_dir = write_tables(tmp_path, {"api_responses": batch})
        result_df = end_to_end.responses_to_mirror(spark, data_dir, folder.path)
    expected = fetch_sql_rows(
        data_dir,
        """-- uses: entries
        SELECT symbol, integers[1], numbers[1], numbers[2], integers[2] * 1000, 'c'
        FROM entries WHERE endpoint = 'trades' AND usable""",
    )
    assert sorted(collect_sorted(result_df.drop("id"))) == sorted(
        tuple(row.values()) for row in expected
    )
    assert result_df.select("id").dropna().distinct().count() == len(expected) > 0


def test_sync_rerun_inserts_nothing_and_does_not_duplicate_rejected_rows(
    spark, odd_dir, folder
):
    for _ in range(2):
        mirror.sync_refused_rows(spark, odd_dir, folder.path)
    first, second = (
        report["tables"][0] for report in read_reports(folder.path, "sync_refused_rows")
    )
    assert (
        second
        == first | {"inserted": 0, "ignored": first["ignored"] + first["inserted"]}
        != first
    )
    rejected_df = spark.read.parquet(
        (folder / "refused/recent_trades/edition=0000000002-full").path
    )
    assert rejected_df.count() == first["refused"]


def test_archiving_recovers_from_failure_and_preserves_existing_partition_rows(
    spark, tmp_path, folder
):
    def run_archive(*rows: tuple[int, int | None]) -> list[tuple]:
        klines = [
            {"id": row_id, "ts_ms": day and day * 86_400_000} for row_id, day in rows
        ]
        data_dir = write_tables(
            tmp_path, dict.fromkeys(TABLE_COLUMNS, []) | {"klines": klines}
        )
        return collect_sorted(
            store_health.archive_old_rows(spark, data_dir, folder.path).select(
                "id", "place"
            )
        )

    (folder / "store").write_text("klines", "a file where the table's folder should be")
    with pytest.raises(Exception, match="store/klines"):
        run_archive((1, 7), (2, 8), (3, 10), (4, None))
    Path(folder.path, "store/klines").unlink()
    assert run_archive((5, 7)) == [
        (1, "archive"),
        (2, "store"),
        (3, "store"),
        (4, "store"),
        (5, "archive"),
    ]


def test_all_stages_mirror_entries_exactly_once_after_table_failure(
    spark, odd_dir, folder
):
    (folder / "source").write_text(
        "klines", "a file where the table's folder should be"
    )
    assert (
        end_to_end.run_all_stages(spark, odd_dir, folder.path)
        .select("table_name")
        .distinct()
        .count()
        == 4
    )
    Path(folder.path, "source/klines").unlink()
    mirrors_df = end_to_end.run_all_stages(spark, odd_dir, folder.path)
    assert (
        mirrors_df.select("table_name", "id").dropna().distinct().count()
        == mirrors_df.count()
    )
    for feed in FEEDS:
        timestamp_cols = [
            name for name, dtype in feed.columns.items() if dtype == "timestamp_ntz"
        ]
        feed_df = with_timestamps(
            mirrors_df.filter(col("table_name") == feed.name), *timestamp_cols
        ).select(*feed.columns)
        assert_matches_sql(feed_df, odd_dir, f"load_{feed.name}")
