"""Test CDC parsing, validation and replay on synthetic messages, some deliberately corrupted."""

import json
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tapeline.catalog import LATEST_PRICES, RECENT_TRADES, TABLES
from tapeline.operators.changes import (
    get_current_rows,
    get_latest_messages,
    row_changes,
    find_stale_before_images,
)
from tapeline.operators.envelopes import (
    build_create_messages,
    extract_created_rows,
    with_table_name,
)
from tapeline.operators.topics import find_key_violations, find_rejected_messages
from tapeline.sources.archive import read_messages
from tapeline.sources.kafka import as_messages, build_subscription_options
from tests.compare import collect_sorted
from tests.made_up import (
    MIDNIGHT,
    micros_to_datetime,
    make_change_event,
    make_dataframe,
    make_message,
)

# (message value, whether it counts as a create event, quarantine reason)
ENVELOPE_CASES = [
    (make_change_event("c", id=1, unknown="ignored"), True, None),
    (make_change_event("r", id=1), False, None),
    (make_change_event("u", id=1), False, None),
    (make_change_event("d", id=1), False, None),
    (None, False, None),
    ("connector restarted", False, "not_json"),
    ('{"op":"c","after":{"id":1}', False, "not_json"),
    (b'{"op":"c","after":{"id":1,"symbol":"\xff"}}', False, "not_json"),
    ({"schema": {}, "payload": make_change_event("c", id=1)}, False, "wrapped"),
    (make_change_event("C", id=1), False, "bad_op"),
    ({"op": "c"}, False, "no_row"),
    (make_change_event("c"), True, "no_key"),
    (make_change_event("c", id="3"), True, "no_key"),
    (make_change_event("c", id=3.5), True, "no_key"),
]


def messages(spark, table, values):
    return make_dataframe(
        spark,
        "change_messages",
        [make_message(table, offset, value) for offset, value in enumerate(values)],
    )


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_extracts_only_create_events_with_after_image(spark, table):
    created_df = extract_created_rows(
        messages(spark, table, [value for value, _, _ in ENVELOPE_CASES]),
        table,
        keep=["msg_offset"],
    )
    assert created_df.dtypes[1:] == list(table.stored.items())
    assert [row[0] for row in collect_sorted(created_df)] == [
        offset for offset, (_, is_create, _) in enumerate(ENVELOPE_CASES) if is_create
    ]


def test_rejected_messages_report_first_matching_reason(spark):
    rejected_df = find_rejected_messages(
        messages(spark, RECENT_TRADES, [value for value, _, _ in ENVELOPE_CASES])
    )
    expected = [
        (offset, reason)
        for offset, (_, _, reason) in enumerate(ENVELOPE_CASES)
        if reason
    ]
    assert collect_sorted(rejected_df.select("msg_offset", "reason")) == expected


def test_preserves_string_prices_and_trims_trailing_zeros_from_numeric_prices(spark):
    expected = {
        "101.50": "101.5",
        "7.0": "7.0",
        "0.000012340": "0.00001234",
        "12345678.90": "12345678.9",
        '"101.50"': "101.50",
        '"1.2E-5"': "1.2E-5",
    }
    values = [f'{{"op":"c","after":{{"price":{raw_price}}}}}' for raw_price in expected]
    created_df = extract_created_rows(
        messages(spark, LATEST_PRICES, values), LATEST_PRICES, keep=["msg_offset"]
    )
    assert collect_sorted(created_df.select("msg_offset", "price")) == list(
        enumerate(expected.values())
    )


def test_raw_metadata_option_preserves_metadata(spark):
    messages_df = messages(
        spark,
        RECENT_TRADES,
        [
            make_change_event("c", id=1)
            | {"source": {"lsn": 5}, "transaction": "no object"}
        ],
    )
    assert collect_sorted(
        extract_created_rows(messages_df, RECENT_TRADES).select("source", "transaction")
    ) == [("{}", None)]
    raw_row = extract_created_rows(
        messages_df, RECENT_TRADES, raw_metadata=True
    ).first()
    assert (json.loads(raw_row.source), raw_row.transaction) == ({"lsn": 5}, None)


def test_rows_round_trip_through_create_messages(spark):
    rng = random.Random(3)
    trades = [
        {
            "id": i,
            "symbol": 'Ü"\\😀',
            "trade_id": 2**62 + i,
            "price": rng.random() * 10.0**i,
        }
        for i in range(-30, 30)
    ]
    trades_df = make_dataframe(spark, "recent_trades", trades).select(
        *RECENT_TRADES.row
    )
    messages_df = build_create_messages(
        trades_df.withColumn("at", expr("TIMESTAMP_NTZ '2025-03-15 00:00:00'")),
        RECENT_TRADES,
        "at",
    )
    assert collect_sorted(
        extract_created_rows(messages_df, RECENT_TRADES).select(*RECENT_TRADES.row)
    ) == collect_sorted(trades_df)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 9), st.sampled_from("crud"), st.none() | st.integers(0, 3)
        ),
        min_size=30,
    )
)
def test_current_rows_match_sequential_replay(spark, changelog):
    state = {}
    for offset, (row_id, op, _) in sorted(
        enumerate(changelog),
        key=lambda entry: -1 if entry[1][2] is None else entry[1][2],
    ):
        state.pop(row_id, None)
        if op != "d":
            state[row_id] = offset

    events = [
        make_change_event(op, ts_ms, id=row_id, trade_id=offset)
        for offset, (row_id, op, ts_ms) in enumerate(changelog)
    ]
    messages_df = messages(spark, RECENT_TRADES, events)
    current_df = get_current_rows(
        row_changes(messages_df.union(messages_df).repartition(3), RECENT_TRADES),
        RECENT_TRADES,
    )
    assert collect_sorted(current_df.select("id", "trade_id")) == sorted(state.items())


def test_log_compaction_preserves_current_rows(spark, odd_dir):
    log_df = with_table_name(read_messages(spark, odd_dir, RECENT_TRADES))
    compacted_df = get_latest_messages(log_df)
    expected, actual = (
        collect_sorted(get_current_rows(row_changes(df, RECENT_TRADES), RECENT_TRADES))
        for df in (log_df, compacted_df)
    )
    assert expected == actual != []
    assert compacted_df.count() < log_df.count() / 2


def test_detects_missing_update_from_next_before_image(spark):
    def make_update(old_price: float, new_price: float) -> dict:
        return make_change_event("u", id=1, price=new_price) | {
            "before": {"id": 1, "price": old_price}
        }

    log_df = messages(
        spark,
        RECENT_TRADES,
        [
            make_change_event("c", id=1, price=1.0),
            make_update(1, 2),
            make_update(3, 4),
            make_update(4, 5),
        ],
    )
    assert collect_sorted(
        find_stale_before_images(log_df, RECENT_TRADES).select(
            "msg_offset", "differing_columns"
        )
    ) == [(2, "price")]


def test_reports_rows_with_invalid_keys_or_multiple_partitions(spark):
    # (row ID, partition, message key) for each change message.
    cases = [(1, 0, b'{"id":1}')] * 2 + [(2, 0, b'{"id":2}'), (2, 1, b'{"id":2}')]
    cases += [(3, 0, None), (3, 0, b"\xff"), (3, 0, b'{"id":4}')]
    records = [
        make_message(RECENT_TRADES, offset, make_change_event("u", id=row_id))
        | {"msg_partition": partition, "msg_key": key}
        for offset, (row_id, partition, key) in enumerate(cases)
    ]
    violations_df = find_key_violations(
        with_table_name(make_dataframe(spark, "change_messages", records * 2))
    )
    assert collect_sorted(violations_df.drop("table_name")) == [
        (2, 2, 2, 0, 0),
        (3, 1, 3, 2, 1),
    ]


def test_converts_kafka_records_to_messages(spark):
    records_df = spark.sql(
        f"""SELECT binary('k') AS key, binary('v') AS value, 't' AS topic, 3 AS partition, 9L AS offset,
        timestamp_micros({MIDNIGHT}) AS timestamp"""
    )
    assert (
        as_messages(records_df).dtypes
        == make_dataframe(spark, "change_messages", []).dtypes
    )
    assert collect_sorted(as_messages(records_df)) == [
        ("t", 3, 9, micros_to_datetime(MIDNIGHT), b"k", b"v")
    ]


def test_subscription_starts_at_earliest_offset_unless_overridden():
    assert build_subscription_options([RECENT_TRADES], {}) == {
        "startingOffsets": "earliest",
        "subscribe": "cdc.market.recent_trades",
    }
    assert (
        build_subscription_options(TABLES, {"startingOffsets": "latest"})[
            "startingOffsets"
        ]
        == "latest"
    )


def test_json_numbers_are_coerced_for_string_columns(spark):
    payload = (
        '{"op": "c", "after": {"id": 1, "symbol": 123, "price": 1234567890.12345678}}'
    )
    current_df = get_current_rows(
        row_changes(messages(spark, LATEST_PRICES, [payload]), LATEST_PRICES),
        LATEST_PRICES,
    )
    assert collect_sorted(current_df.select("symbol", "price")) == [
        ("123", "1234567890.1234567")
    ]
