"""Streaming jobs must produce the same tables regardless of micro-batch boundaries or crash points."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tapeline.catalog import LATEST_PRICES, RECENT_TRADES
from tapeline.functions.epochs import DAY, HALF_HOUR, HOUR, MINUTE
from tapeline.plans import end_to_end, live
from tapeline.sinks.keyed import KeyedTable
from tapeline.sinks.parquet import AppendTable
from tapeline.sources.archive import stream_messages
from tapeline.streaming.candles import start_live_candles
from tapeline.streaming.runner import Streams
from tapeline.streaming.ticks import parse_created_trades
from tapeline.workspace import Folder
from tests.compare import collect_sorted
from tests.made_up import (
    MIDNIGHT,
    micros_to_datetime,
    make_change_event,
    make_message,
    generate_edge_case_tables,
    write_tables,
)


@pytest.fixture
def run_through_crashes(monkeypatch):
    """Provide a runner that crashes a job after each commit to a folder, retries it and returns the crash count."""
    original_rename = Folder.rename
    crash_paths = set()

    def rename_and_crash(self, target):
        original_rename(self, target)
        if target.path.startswith(tuple(crash_paths)):
            raise OSError("made-up crash")

    def run_with_retries(job, folder: Folder) -> int:
        crash_paths.add(folder.path)
        for crash_count in range(20):
            try:
                job()
            except (StreamingQueryException, OSError) as error:
                assert "made-up crash" in str(error)
            else:
                crash_paths.remove(folder.path)
                return crash_count
        raise AssertionError("the stream makes no progress")

    monkeypatch.setattr(Folder, "rename", rename_and_crash)
    return run_with_retries


@pytest.fixture
def constant_compaction(monkeypatch) -> None:
    monkeypatch.setattr(
        KeyedTable,
        "_is_due_for_compaction",
        lambda table: table._current()[1].batch_count() > 0,
    )


def test_later_create_events_insert_without_updating_existing_mirror_rows(
    spark, tmp_path, folder
):
    def run_stream(*create_events: tuple[int, int]) -> list[tuple]:
        messages = [
            make_message(LATEST_PRICES, ts_ms, make_change_event("c", ts_ms, id=row_id))
            for row_id, ts_ms in create_events
        ]
        tables = {
            "change_messages": messages,
            "latest_prices": [],
            "mirror_latest_prices": [],
        }
        mirror_df = end_to_end.topic_to_mirror(
            spark, write_tables(tmp_path, tables), folder.path
        )
        return collect_sorted(mirror_df.select("id", "ts_ms"))

    assert run_stream((1, 10), (1, 11)) == [(1, 11)]
    assert run_stream((1, 12), (2, 13)) == [(1, 11), (2, 13)]


def make_trade_message(offset: int, event_time: int, delay: int = 0) -> dict:
    event = make_change_event(
        "c",
        id=offset,
        symbol="HOT",
        trade_id=offset,
        price=float(offset),
        qty=1.0,
        time=MIDNIGHT + event_time,
    )
    return make_message(
        RECENT_TRADES, offset, event, arrived=MIDNIGHT + event_time + delay
    )


def test_candle_is_finalized_exactly_one_hour_after_window_end(spark, tmp_path, folder):
    def run_stream(*messages: dict) -> list[tuple]:
        data_dir = write_tables(tmp_path, {"change_messages": list(messages)})
        return collect_sorted(
            live.stream_candles_final(spark, data_dir, folder.path).select(
                "open_time", "num_trades"
            )
        )

    assert (
        run_stream(
            make_trade_message(1, 0), make_trade_message(2, HALF_HOUR + HOUR - 1)
        )
        == []
    )
    assert (
        run_stream(
            make_trade_message(3, HALF_HOUR - 1, delay=HOUR),
            make_trade_message(4, HALF_HOUR - 2, delay=HOUR + 1),
        )
        == []
    )
    assert run_stream(
        make_trade_message(5, HALF_HOUR + HOUR), make_trade_message(6, DAY, delay=-HOUR)
    ) == [(micros_to_datetime(MIDNIGHT), 2)]
    assert collect_sorted(
        spark.read.parquet((folder / "late_trades").path).select("trade_id")
    ) == [(4,), (6,)]


@pytest.fixture
def a_batch_per_file(monkeypatch) -> None:
    monkeypatch.setattr("tapeline.sources.archive.BATCH_BYTES", 1)


def test_late_trade_for_finalized_candle_is_quarantined(spark, tmp_path, folder):
    for messages in (
        [make_trade_message(1, 0), make_trade_message(2, DAY)],
        [make_trade_message(1, 0), make_trade_message(3, MINUTE)],
    ):
        candles_df = live.stream_candles_final(
            spark, write_tables(tmp_path, {"change_messages": messages}), folder.path
        )
    assert collect_sorted(candles_df.select("num_trades")) == [(1,)]
    assert collect_sorted(
        spark.read.parquet((folder / "late_trades").path).select("trade_id")
    ) == [(3,)]


def test_long_running_stream_invokes_callback_each_time_it_catches_up(
    spark, tmp_path, folder, a_batch_per_file
):
    def write_two_files() -> None:
        for _ in range(2):
            write_tables(tmp_path, {"change_messages": [make_trade_message(1, 0)]})

    def on_caught_up() -> None:
        batch_counts.append(table.batch_count())
        (write_two_files if len(batch_counts) < 2 else streams.stop)()

    table = AppendTable(folder / "topics", {"topic": "string"})
    batch_counts = []
    write_two_files()
    with Streams(folder, "10 milliseconds") as streams:
        messages_df = stream_messages(spark, str(tmp_path))
        streams.each_batch(
            "topics", messages_df, table.append, table.has_batch, caught_up=on_caught_up
        )
    assert batch_counts == [2, 4]


def test_live_candles_drop_trades_beyond_allowed_lateness(spark, tmp_path, folder):
    def run_stream(*messages: dict) -> list[tuple]:
        data_dir = write_tables(tmp_path, {"change_messages": list(messages)})
        with Streams(folder) as streams:
            candles_table = start_live_candles(
                streams,
                parse_created_trades(stream_messages(spark, data_dir)),
                lateness=HOUR,
            )
        return collect_sorted(candles_table.read().select("open_time", "num_trades"))

    run_stream(make_trade_message(1, 0), make_trade_message(2, DAY))
    assert run_stream(
        make_trade_message(3, MINUTE), make_trade_message(4, DAY + MINUTE)
    ) == [(micros_to_datetime(MIDNIGHT), 1), (micros_to_datetime(MIDNIGHT + DAY), 2)]


def test_query_failure_stops_other_queries(spark, odd_dir, folder):
    def fail_batch(batch_df, batch_id):
        raise ValueError("made-up failure")

    topics_df = stream_messages(spark, odd_dir).select("topic")
    with pytest.raises(StreamingQueryException, match="made-up failure"), Streams(
        folder, "1 second"
    ) as streams:
        streams.append(
            "healthy", topics_df, AppendTable(folder / "healthy", {"topic": "string"})
        )
        streams.each_batch("failing", topics_df, fail_batch, lambda batch_id: False)
    assert not any(query.isActive for query in streams.queries)


def test_streams_leave_session_config_unchanged(spark, empty_dir):
    original_conf = spark.conf.getAll
    live.stream_price_board(spark, empty_dir)
    assert spark.conf.getAll == original_conf
