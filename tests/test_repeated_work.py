"""Jobs that write multiple tables must not rescan data for results available from an earlier pass."""

import re

import pytest

from tapeline.batch.bridge import COPY_METRICS, insert_or_ignore
from tapeline.catalog import KLINES
from tapeline.operators import ranges
from tapeline.plans import end_to_end, mirror
from tapeline.sinks.parquet import AppendTable
from tests.compare import read_reports, collect_sorted
from tests.made_up import (
    TABLE_COLUMNS,
    make_change_event,
    make_dataframe,
    make_message,
    write_tables,
)
from tests.test_query_plans import spark_without_broadcast, get_executed_plan

EMPTY_TABLES = dict.fromkeys(TABLE_COLUMNS, [])


@pytest.fixture
def counted(spark, monkeypatch) -> list[str]:
    """Capture the executed plan of every DataFrame on which ``count()`` is called."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_count = dataframe_cls.count

    def spy_count(df):
        plans.append(get_executed_plan(df))
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", spy_count)
    return plans


@pytest.fixture
def appended(folder, monkeypatch) -> dict[str, str]:
    """Capture the executed plan of each table's latest append, keyed by path relative to ``folder``."""
    plans, original_append = {}, AppendTable.append

    def spy_append(table, df, batch=None):
        plans[table.folder.path.removeprefix(f"{folder.path}/")] = get_executed_plan(df)
        return original_append(table, df, batch)

    monkeypatch.setattr(AppendTable, "append", spy_append)
    return plans


def candle(
    row_id: int | None, ts_ms: int | None = 0, symbol: str | None = "HOT"
) -> dict:
    return {"id": row_id, "symbol": symbol, "ts_ms": ts_ms}


def create(offset: int | None, row: dict) -> dict:
    return make_message(KLINES, offset, make_change_event("c", **row))


@pytest.mark.parametrize(
    ("last_id", "store_is_searched"), [(100, False), (10**12, True)]
)
def test_sync_deduplicates_create_events_once_and_prunes_store_scan(
    spark, tmp_path, folder, monkeypatch, counted, appended, last_id, store_is_searched
):
    search_plans = []
    original_occupied_blocks = ranges._occupied_blocks

    def spy_occupied_blocks(df, *args):
        search_plans.append(get_executed_plan(df))
        return original_occupied_blocks(df, *args)

    monkeypatch.setattr(ranges, "_occupied_blocks", spy_occupied_blocks)
    monkeypatch.setattr(mirror, "TABLES", [KLINES])
    tables = {
        "klines": [candle(row_id) for row_id in [*range(100), last_id]],
        "mirror_klines": [candle(1), candle(5)],
        "change_messages": [create(0, candle(98)), create(1, candle(101))],
    }
    outcomes_df = mirror.sync_refused_rows(
        spark_without_broadcast(spark), write_tables(tmp_path, tables), folder.path
    )
    [store_scan] = re.findall(
        r"FileScan .*/klines\.parquet.*", get_executed_plan(outcomes_df)
    )
    assert "LessThanOrEqual(id,5)" in store_scan
    assert "max_by" not in appended["mirror_klines"] + get_executed_plan(outcomes_df)
    assert all("change_messages" in plan for plan in counted)
    assert sum("/klines.parquet" in plan for plan in search_plans) == store_is_searched
    assert sum("/mirror_klines" in plan for plan in search_plans) == 1
    assert collect_sorted(outcomes_df.filter("outcome = 'ignored'").select("id")) == [
        (1,),
        (5,),
        (98,),
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize(("least_id", "last_id"), [(0, 9), (-(2**63), 10**9)])
def test_sync_classifies_rows_with_duplicates_extreme_ids_and_nulls(
    spark, tmp_path, folder, least_id, last_id
):
    max_bigint = 2**63 - 1
    store_rows = [
        candle(1),
        candle(1),
        candle(2, None),
        candle(3, symbol=None),
        candle(None),
        *[candle(last_id)] * 2,
    ]
    create_messages = [
        create(0, candle(2, 1)),
        create(2, candle(3, 2)),
        *[create(1, candle(3, 3))] * 2,
        create(3, candle(4, 4)),
        *[create(4, candle(max_bigint, 5))] * 2,
        create(5, candle(least_id, None)),
        create(6, candle(None, 6, None)),
        create(7, candle(5, 7)),
        create(None, candle(5, 8)),
        create(8, candle(last_id)),
    ]
    mirror_rows = [candle(row_id) for row_id in (1, 4, 4, least_id, None)]
    data_dir = write_tables(
        tmp_path,
        EMPTY_TABLES
        | {
            "klines": store_rows,
            "mirror_klines": mirror_rows,
            "change_messages": create_messages,
        },
    )
    outcomes_df = mirror.sync_refused_rows(spark, data_dir, folder.path)
    expected = {
        "ignored": [
            (least_id, None),
            (1, 0),
            (1, 0),
            (2, 1),
            (3, 2),
            (3, 3),
            (4, 4),
            (5, 7),
            (last_id, 0),
            (max_bigint, 5),
        ],
        "inserted": [
            (2, None),
            (3, 3),
            (5, 8),
            (last_id, 0),
            (last_id, 0),
            (max_bigint, 5),
        ],
        "refused": [(None, 0), (None, 6), (3, 0)],
    }
    assert collect_sorted(outcomes_df.select("outcome", "id", "ts_ms")) == [
        (outcome, *row) for outcome, rows in expected.items() for row in rows
    ]
    [report] = read_reports(folder.path, "sync_refused_rows")
    counts = {
        table["table_name"]: [table[name] for name in ("rows_read", *expected)]
        for table in report["tables"]
    }
    assert counts.pop("klines") == [19, 10, 6, 3]
    assert list(counts.values()) == [[0, 0, 0, 0]] * 4


def test_all_stages_report_initial_load_counts_without_rescanning(
    spark, odd_dir, folder, counted
):
    mirrors_df = end_to_end.run_all_stages(spark, odd_dir, folder.path)
    assert not any("FileScan" in plan for plan in counted)
    [report] = read_reports(folder.path, "all_stages")
    reported = {
        metrics["table_name"]: [metrics[name] for name in COPY_METRICS]
        for metrics in report["mirror"]
    }
    assert reported == {
        name: [count, count, 0, count]
        for name, count in collect_sorted(mirrors_df.groupBy("table_name").count())
    }


def test_copy_metrics_handle_edge_case_rows_and_non_empty_mirrors(spark, folder):
    def copy_rows(name: str, rows: list[dict], **constraints) -> list[int]:
        target = AppendTable(folder / name, KLINES.stored)
        counts = insert_or_ignore(
            make_dataframe(spark, "klines", rows), target, **constraints
        )
        return [counts[metric] for metric in COPY_METRICS]

    edge_case_rows = [candle(1), candle(1), candle(None), candle(2, None, None)]
    assert copy_rows("new", edge_case_rows) == [4, 4, 0, 4]
    assert copy_rows("new", edge_case_rows) == [4, 1, 3, 5]
    assert copy_rows("empty", []) == [0, 0, 0, 0]
    assert copy_rows("unique", [candle(1), candle(2)], unique=["symbol"]) == [
        2,
        1,
        1,
        1,
    ]
    make_dataframe(spark, "klines", [candle(1), candle(7)]).write.parquet(
        (folder / "plain_files").path
    )
    assert copy_rows("plain_files", edge_case_rows[:3]) == [3, 1, 2, 3]
