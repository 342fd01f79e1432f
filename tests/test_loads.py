"""Tests for loading synthetic API responses, including deliberately malformed ones."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from tapeline.batch.loads import with_serial_ids
from tapeline.operators.payloads import (
    DEPTH_FEED,
    FEEDS,
    KLINES_FEED,
    TICKER_FEED,
    extract_feed_rows,
    parse_responses,
)
from tapeline.plans import extract
from tests.compare import read_reports, collect_sorted
from tests.made_up import (
    MIDNIGHT,
    micros_to_datetime,
    make_dataframe,
    make_response,
    make_ticker_body,
    write_tables,
)

TRADE = {"id": 1, "price": "2.5", "qty": 3, "time": 1000}
CANDLE = [0, "1", "4", "0.5", 2, "9.0", 1_799_999, "ignored", 12]


def parse_and_load_rows(spark, feed, body) -> list[tuple]:
    responses_df = make_dataframe(
        spark, "api_responses", [make_response(1, feed.endpoint, body)]
    )
    return collect_sorted(extract_feed_rows(parse_responses(responses_df, feed), feed))


def test_candle_fields_are_parsed_by_position(spark):
    close_time = datetime(1970, 1, 1, 0, 29, 59, 999_000)
    assert parse_and_load_rows(spark, KLINES_FEED, [CANDLE]) == [
        ("HOT", datetime(1970, 1, 1), 1.0, 4.0, 0.5, 2.0, 9.0, close_time, 12)
    ]


def test_ticker_preserves_payload_symbol_and_quote_volume_string(spark):
    [ticker] = parse_and_load_rows(
        spark, TICKER_FEED, make_ticker_body(quoteVolume="10.500", venue="ignored")
    )
    assert ticker == (
        "BODY",
        2.5,
        2.5,
        2.5,
        2.5,
        2.5,
        "10.500",
        micros_to_datetime(1000),
        micros_to_datetime(2000),
        3,
        4,
        2,
    )


def test_numeric_quote_volume_preserves_original_formatting(spark):
    quote_volumes = ["101.50", "12345678.90", "1e2", "7"]
    bodies = [
        json.dumps(make_ticker_body(quoteVolume="?")).replace('"?"', quote_volume)
        for quote_volume in quote_volumes
    ]
    responses_df = make_dataframe(
        spark, "api_responses", [make_response(1, "ticker", body) for body in bodies]
    )
    tickers_df = extract_feed_rows(
        parse_responses(responses_df, TICKER_FEED), TICKER_FEED
    )
    assert collect_sorted(tickers_df.select("quote_volume")) == list(zip(quote_volumes))


def test_new_ticker_field_adds_column_to_loaded_table(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path,
        {"api_responses": [make_response(1, "ticker", make_ticker_body(lotSize=5))]},
    )
    assert extract.load_daily_ticker(spark, data_dir, folder.path).columns == list(
        TICKER_FEED.columns
    )
    assert collect_sorted(
        spark.read.parquet((folder / "daily_ticker").path).select("lotSize")
    ) == [(5,)]


def test_deep_order_book_loads_all_levels(spark):
    book = {
        "lastUpdateId": 7,
        "bids": [[str(price), "1"] for price in range(5000)],
        "asks": [],
    }
    assert parse_and_load_rows(spark, DEPTH_FEED, book) == [
        (7, "HOT", "bid", price, 1.0, micros_to_datetime(MIDNIGHT))
        for price in range(5000)
    ]


def test_parse_responses_reports_reject_reason_and_entry_counts(spark):
    cases = [
        ("trades", [TRADE, TRADE], (None, 2, 0)),
        ("trades", [], (None, 0, 0)),
        (
            "trades",
            [TRADE, 5, TRADE | {"id": "1"}, TRADE | {"price": "NaN"}, None],
            ("bad_entries", 1, 4),
        ),
        ("trades", TRADE, ("bad_body", 0, 0)),
        ("klines", [CANDLE[:8], CANDLE, ["0", *CANDLE[1:]], {}], ("bad_entries", 1, 3)),
        ("klines", "[[0,", ("bad_body", 0, 0)),
        ("price", {}, ("bad_entries", 0, 1)),
        ("price", "<html>", ("bad_body", 0, 0)),
        ("price", None, ("bad_body", 0, 0)),
        (
            "depth",
            {"bids": [7, ["1", "2"]], "asks": [["1"]], "lastUpdateId": 1},
            ("bad_entries", 1, 2),
        ),
        ("depth", {"lastUpdateId": 1, "bids": []}, ("bad_body", 0, 0)),
        ("depth", {"lastUpdateId": "1", "bids": [], "asks": []}, ("bad_body", 0, 0)),
        ("unknown", "anything", (None, 0, 0)),
    ]
    responses = [
        make_response(response_id, endpoint, body)
        for response_id, (endpoint, body, _) in enumerate(cases)
    ]
    parsed_df = parse_responses(
        make_dataframe(spark, "api_responses", responses), *FEEDS
    )
    results = collect_sorted(
        parsed_df.select("response_id", "reason", "good_entries", "bad_entries")
    )
    assert [result[1:] for result in results] == [expected for _, _, expected in cases]


def test_load_appends_rows_and_quarantines_invalid_responses(spark, tmp_path, folder):
    valid = make_response(1, "trades", [TRADE])
    rate_limited = make_response(2, "trades", "slow down", status=429)
    data_dir = write_tables(
        tmp_path,
        {
            "api_responses": [
                valid,
                valid,
                rate_limited,
                make_response(3, "trades", "[{"),
            ]
        },
    )

    assert extract.load_recent_trades(spark, data_dir, folder.path).count() == 1
    rejects_df = spark.read.parquet((folder / "rejects").path).select(
        "response_id", "reason", "body"
    )
    assert collect_sorted(rejects_df) == [
        (2, "failed_request", "slow down"),
        (3, "bad_body", "[{"),
    ]
    [counts] = read_reports(folder.path, "load")[0]["tables"]
    assert (
        counts["responses"],
        counts["failed"],
        counts["empty_responses"],
        counts["rows_loaded"],
    ) == (3, 1, 1, 1)
    assert extract.load_recent_trades(spark, data_dir, folder.path).count() == 2


def test_table_write_failure_does_not_block_other_tables(spark, tmp_path, folder):
    responses = [
        make_response(1, "trades", [TRADE]),
        make_response(2, "klines", [CANDLE]),
    ]
    data_dir = write_tables(tmp_path, {"api_responses": responses})
    for table in ("klines", "rejects"):
        folder.write_text(table, "a file where the table's folder should be")

    results = {
        row.table_name: row
        for row in extract.load_all_tables(spark, data_dir, folder.path).collect()
    }
    assert [name for name, row in results.items() if row.error] == ["klines"]
    assert (
        results["klines"].responses,
        results["klines"].rows_loaded,
        results["recent_trades"].rows_loaded,
    ) == (1, 0, 1)
    assert read_reports(folder.path, "load")[0]["rejects"]["error"]
    with pytest.raises(RuntimeError, match="could not write klines"):
        extract.load_klines(spark, data_dir, folder.path)


def test_incremental_load_continues_past_failed_table_and_backfills_after_recovery(
    spark, tmp_path, folder
):
    def load_and_get_failed_tables(*new_responses: dict) -> list[str]:
        extract.load_new_responses(
            spark,
            write_tables(tmp_path, {"api_responses": list(new_responses)}),
            folder.path,
        )
        return [
            table["table_name"]
            for table in read_reports(folder.path, "load")[-1]["tables"]
            if table["error"]
        ]

    def read_response_ids(table: str) -> list[tuple]:
        return collect_sorted(
            spark.read.parquet((folder / table).path).select("response_id")
        )

    folder.write_text("klines", "a file where the table's folder should be")
    assert load_and_get_failed_tables(make_response(1, "klines", [CANDLE])) == [
        "klines"
    ]
    assert load_and_get_failed_tables(
        make_response(2, "klines", [CANDLE]), make_response(3, "trades", [TRADE])
    ) == ["klines"]
    assert read_response_ids("recent_trades") == [(3,)]
    Path(folder.path, "klines").unlink()
    assert load_and_get_failed_tables(make_response(1, "klines", [CANDLE])) == []
    assert (read_response_ids("klines"), read_response_ids("recent_trades")) == (
        [(1,), (2,)],
        [(3,)],
    )


def test_serial_ids_are_new_distinct_and_independent_of_partitioning(spark):
    df = spark.range(500).toDF("key")
    rows_with_ids = collect_sorted(with_serial_ids(df, ["key"], after=90, lanes=7))
    assert rows_with_ids == collect_sorted(
        with_serial_ids(df.repartition(3), ["key"], after=90, lanes=7)
    )
    ids = {row_id for _, row_id in rows_with_ids}
    assert len(ids) == 500 and min(ids) > 90
