"""Synthetic test data, including deliberately corrupted JSON.

``generate_edge_case_tables`` samples every value from a small set, so that ties, duplicates,
boundary values and nulls occur frequently.
"""

import json
import math
import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tapeline.catalog import (
    MESSAGE_COLUMNS,
    POSITION_COLUMNS,
    RESPONSE_COLUMNS,
    TABLES,
    TableSpec,
    to_ddl,
)
from tapeline.functions.epochs import DAY, HALF_HOUR, HOUR, MINUTE
from tapeline.operators.candles import PRICE_COLUMNS

# 2025-03-15 00:00 UTC in epoch microseconds.
MIDNIGHT = 1_741_996_800_000_000

TABLE_COLUMNS = {
    "api_responses": RESPONSE_COLUMNS,
    "change_messages": MESSAGE_COLUMNS,
    **{
        prefix + table.name: table.stored
        for table in TABLES
        for prefix in ("", "mirror_")
    },
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The last two sort differently by code point than by UTF-16 code unit.
_SYMBOLS = ["HOT", "HOT", "HOT", "hot", "HOT ", "ÜBER", "ｚ", "😀"]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
_EDGE_CASE_STRINGS = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1,204.5",
    "5d",
    "0x1p3",
    " 2.5 ",
    "-1",
    "1e2",
    "1e999",
]
_EDGE_CASE_JSON_VALUES = [
    None,
    "7",
    "xx",
    "",
    "NaN",
    3.5,
    4.0,
    -1,
    0,
    True,
    [1],
    {"a": 1},
]
_ARRIVAL_DELAYS = [0, 0, 1, 5 * MINUTE, 5 * MINUTE + 1, HOUR, HOUR + 1, -1, 5 * HOUR]
_MAX_HALF_HOUR_BOUNDARY = 2**63 // HALF_HOUR * HALF_HOUR
_EXTREME_NUMBERS = {
    "bigint": [
        2**63 - 1,
        -(2**63),
        _MAX_HALF_HOUR_BOUNDARY,
        -_MAX_HALF_HOUR_BOUNDARY,
        MIDNIGHT * 1000,
        -MIDNIGHT * 30,
    ],
    "int": [2**31 - 1, -(2**31)],
    "double": [1.7e308, 1e160, 1e-160, 5e-324, -0.0],
}
_EXTREME_STRINGS = [
    *[str(number) for numbers in _EXTREME_NUMBERS.values() for number in numbers],
    "1e999",
    "9" * 40,
    "9" * 1200,
]
_INVALID_JSON_OBJECTS = [
    "",
    "null",
    "5",
    '"text"',
    "[1,2]",
    "<html>",
    "{'op':'c'}",
    "{}{}",
    '[{"op":"c","after":{}}]',
]


def micros_to_datetime(micros: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(microseconds=micros)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Append one Parquet file to each of the named tables."""
    for name, rows in tables.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in TABLE_COLUMNS[name].items()
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(output_dir)


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(rows, to_ddl(TABLE_COLUMNS[table_name]))


def make_change_event(op: str, ts_ms: int | None = 1, **row: object) -> dict:
    return {"op": op, "ts_ms": ts_ms, "before" if op == "d" else "after": row}


def make_message(
    table: TableSpec,
    offset: int,
    value: dict | str | bytes | None,
    arrived: int = MIDNIGHT,
) -> dict:
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "topic": table.topic,
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_time": micros_to_datetime(arrived),
        "msg_key": None,
        "value": payload.encode() if isinstance(payload, str) else payload,
    }


def make_response(
    response_id: int, endpoint: str, body: object, status: int | None = 200
) -> dict:
    return {
        "response_id": response_id,
        "run_id": 1,
        "endpoint": endpoint,
        "symbol": "HOT",
        "status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        "captured_at": micros_to_datetime(MIDNIGHT),
    }


def make_ticker_body(**overrides: object) -> dict:
    prices = dict.fromkeys(
        ["openPrice", "highPrice", "lowPrice", "lastPrice", "volume", "quoteVolume"],
        "2.50",
    )
    return {
        "symbol": "BODY",
        **prices,
        "openTime": 1,
        "closeTime": 2,
        "firstId": 3,
        "lastId": 4,
        "count": 2,
        **overrides,
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables, with change messages sorted by arrival time."""
    rng = random.Random(seed)
    tables = {
        "api_responses": _generate_responses(rng),
        "change_messages": _messages(rng),
    }
    for table in TABLES:
        rows = (
            _generate_candle_series(rng)
            if table.name == "klines"
            else [_random_row(rng, table) for _ in range(900)]
        )
        stored_rows = [
            _stored(rng, table, row, row_id)
            for row_id, row in enumerate(rows, start=20)
        ]
        mirror_rows = [
            _stored(rng, table, row, row["id"]) for row in rng.sample(stored_rows, 150)
        ]
        tables[table.name], tables[f"mirror_{table.name}"] = (
            stored_rows[:-40],
            mirror_rows,
        )
    return tables


def generate_extreme_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the edge-case tables with some numbers, in columns and JSON payloads, replaced by extreme values."""
    rng = random.Random(seed)

    def inject_into_text(text: str) -> str:
        return re.sub(
            r"-?\d[\d.]*",
            lambda match: (
                rng.choice(_EXTREME_STRINGS) if rng.random() < 0.04 else match[0]
            ),
            text,
        )

    def inject_extremes(column: str, dtype: str, value: object) -> object:
        if column == "body" and value:
            return inject_into_text(value)
        if column == "value" and value:
            return inject_into_text(value.decode(errors="replace")).encode()
        should_replace = (
            dtype in _EXTREME_NUMBERS
            and column not in ("id", "response_id", *POSITION_COLUMNS)
            and rng.random() < 0.04
        )
        return rng.choice(_EXTREME_NUMBERS[dtype]) if should_replace else value

    tables = {
        name: [
            {
                column: inject_extremes(column, dtype, row[column])
                for column, dtype in columns.items()
            }
            for row in rows
        ]
        for name, rows in generate_edge_case_tables(seed).items()
        for columns in [TABLE_COLUMNS[name]]
    }
    for candle in rng.sample(tables["klines"], 60):
        candle.update(
            dict.fromkeys(PRICE_COLUMNS, rng.choice(_EXTREME_NUMBERS["double"]))
        )
    return tables


def _random_timestamp(rng: random.Random) -> int:
    if rng.random() < 0.02:
        return rng.choice([-1, 0, MIDNIGHT // 1000])
    offset = (
        rng.randrange(-2, 2) * DAY
        + rng.choice([0, 0, 1, 6, 13]) * HOUR
        + rng.choice([0, 5, 30]) * MINUTE
    )
    return MIDNIGHT + offset + rng.choice([-1, 0, 0, 1])


def _random_row(rng: random.Random, table: TableSpec) -> dict:
    def generate_value(column: str, dtype: str) -> object:
        if column in table.times:
            return _random_timestamp(rng)
        if column == "symbol":
            return rng.choice(_SYMBOLS)
        if column == "side":
            return rng.choice(["bid", "ask"] * 4 + ["BID", "sell"])
        if column == "trade_id":
            return rng.choice([0, 1 << 18, 1 << 40]) + rng.randrange(-25, 25)
        if column == "update_id":
            return rng.choice([3, rng.randrange(40)])
        number = 100 + rng.randrange(-8, 8) / 2
        return {"double": number, "string": f"{number:.3f}"}.get(
            dtype, rng.randrange(5)
        )

    return {
        column: generate_value(column, dtype) for column, dtype in table.row.items()
    }


def _stored(rng: random.Random, table: TableSpec, row: dict, row_id: int) -> dict:
    def sample_edge_case(column: str, dtype: str) -> object:
        return rng.choice(
            _EDGE_CASE_STRINGS
            if column in table.numeric_text
            else _EDGE_CASE_NUMBERS if dtype == "double" else [None]
        )

    row = {"source": "{}", "op": "c", "ts_ms": 5, "transaction": None} | row
    corrupted_fields = {
        column: sample_edge_case(column, dtype)
        for column, dtype in table.stored.items()
        if rng.random() < 0.02
    }
    return row | corrupted_fields | {"id": row_id}


def _generate_candle_series(rng: random.Random) -> list[dict]:
    """Generate candle series with chained correlations, plus one flat series, gaps of about a day, and revisions."""
    slots = [*range(60), *range(108, 140), *range(189, 230), *range(900, 1060)]
    shocks = {slot: (rng.gauss(0, 0.01), rng.gauss(0, 0.01)) for slot in slots}
    angles = {
        "😀": 0.0,
        "HOT": 0.6,
        "ｚ": 1.2,
        "ÜBER": 1.8,
        "hot": 3.5,
        "HOT ": 3.6,
        "FLAT": None,
    }
    rows = []
    for symbol, angle in angles.items():
        close_price = 100.0
        for slot in slots:
            open_price = close_price
            if angle is not None:
                close_price *= math.exp(
                    shocks[slot][0] * math.cos(angle)
                    + shocks[slot][1] * math.sin(angle)
                )
            open_time = MIDNIGHT + (slot - 1120) * HALF_HOUR + (rng.random() < 0.01)
            candle = {
                "symbol": symbol,
                "open_time": open_time,
                "open_price": open_price,
                "high_price": max(open_price, close_price) * rng.choice([1, 1.001]),
                "low_price": min(open_price, close_price)
                * (1.5 if rng.random() < 0.01 else 1),
                "close_price": close_price,
                "volume": rng.choice([0.0, 5.0, 80.0, 300.5]),
                "close_time": open_time + HALF_HOUR - 1000,
                "num_trades": rng.randrange(9),
            }
            rows += [candle, *[candle | {"volume": 5.0}] * (rng.random() < 0.2)]
    rng.shuffle(rows)
    return rows


def _corrupt_fields(
    rng: random.Random, fields: dict | list, rate: float
) -> dict | list:
    """Randomly drop some values and replace others with values of the wrong type."""
    if isinstance(fields, list):
        return list(_corrupt_fields(rng, dict(enumerate(fields)), rate).values())
    remaining = {
        name: value for name, value in fields.items() if rng.random() > rate / 2
    }
    return {
        name: rng.choice(_EDGE_CASE_JSON_VALUES) if rng.random() < rate else value
        for name, value in remaining.items()
    }


def _serialize_with_corruption(rng: random.Random, document: object) -> str | None:
    text = json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    if rng.random() < 0.92:
        return text
    return rng.choice(
        [
            None,
            text[: rng.randrange(len(text))],
            text + " x",
            rng.choice(_INVALID_JSON_OBJECTS),
        ]
    )


def _generate_responses(rng: random.Random) -> list[dict]:
    def make_number() -> object:
        return (
            rng.choice(_EDGE_CASE_STRINGS)
            if rng.random() < 0.04
            else rng.choice(["1.50", "20", 3.25, 4, "0"])
        )

    def make_entries(factory) -> list:
        return _corrupt_fields(
            rng,
            [_corrupt_fields(rng, factory(), 0.03) for _ in range(rng.randrange(5))],
            0.08,
        )

    def make_candle() -> list:
        open_time_ms = (MIDNIGHT - rng.randrange(58, 66) * HALF_HOUR) // 1000
        return [
            open_time_ms,
            *[make_number() for _ in range(5)],
            open_time_ms + 1_799_999,
            "9",
            rng.randrange(9),
            "0",
        ]

    body_factories = {
        "price": lambda: _corrupt_fields(
            rng, {"symbol": "BODY", "price": make_number()}, 0.1
        ),
        "ticker": lambda: _corrupt_fields(
            rng,
            make_ticker_body(
                lastPrice=make_number(), quoteVolume=make_number(), venue="süd"
            ),
            0.02,
        ),
        "klines": lambda: make_entries(make_candle),
        "trades": lambda: make_entries(
            lambda: {
                "id": rng.randrange(9),
                "price": make_number(),
                "qty": make_number(),
                "time": -5,
            }
        ),
        "depth": lambda: _corrupt_fields(
            rng,
            {
                "lastUpdateId": 7,
                **{
                    side: make_entries(lambda: [make_number(), make_number()])
                    for side in ("bids", "asks")
                },
            },
            0.06,
        ),
        "status": dict,
    }
    rows = []
    for response_id in range(600):
        endpoint = rng.choice(list(body_factories))
        body = _serialize_with_corruption(
            rng,
            body_factories[
                endpoint if rng.random() < 0.95 else rng.choice(list(body_factories))
            ](),
        )
        row = make_response(
            response_id, endpoint, body, rng.choice([200] * 9 + [None, 429])
        )
        rows.append(
            row
            | {
                "run_id": response_id // 12,
                "symbol": rng.choice(_SYMBOLS),
                "captured_at": micros_to_datetime(_random_timestamp(rng)),
            }
        )
    return rows + rng.choices(rows, k=60)


def _random_envelope(rng: random.Random, table: TableSpec, arrived: int) -> dict:
    def make_row_image() -> dict:
        row = (
            _random_row(rng, table)
            | {"id": row_id}
            | ({"venue": "süd", "Symbol": 1} if rng.random() < 0.05 else {})
        )
        row[table.event_time] = arrived - rng.choice(_ARRIVAL_DELAYS)
        return _corrupt_fields(
            rng,
            row
            | {
                column: float(row[column])
                for column in table.numeric_text
                if rng.random() < 0.7
            },
            0.03,
        )

    row_id = rng.choice([7, rng.randrange(60), rng.randrange(60)])
    op = rng.choice("ccccccccruuuddC")
    ts_ms = MIDNIGHT // 1000 + rng.randrange(-6, 6) * 400_000
    envelope = {
        "before": make_row_image() if op in "ud" else None,
        "after": None if op == "d" else make_row_image() if rng.random() < 0.97 else {},
        "source": _corrupt_fields(
            rng,
            {"ts_ms": ts_ms - 9, "txId": rng.randrange(30), "lsn": rng.randrange(4)},
            0.05,
        ),
        "op": op,
        "ts_ms": ts_ms,
        "transaction": rng.choice([None, {"id": "1"}]),
    }
    envelope = _corrupt_fields(rng, envelope, 0.03)
    return {"schema": {}, "payload": envelope} if rng.random() < 0.04 else envelope


def _messages(rng: random.Random) -> list[dict]:
    rows, offsets = [], {}
    for i in range(2400):
        table = rng.choice([*TABLES, TABLES[0], TABLES[-1]])
        arrival_time = MIDNIGHT + (i // 24 - 50) * 5 * MINUTE
        row = make_message(
            table,
            0,
            _serialize_with_corruption(rng, _random_envelope(rng, table, arrival_time)),
            arrival_time,
        )
        if rng.random() < 0.01:
            row["value"] = b'{"op":"c","after":{"id":1,"symbol":"\xff"}}'
        elif rng.random() < 0.02:
            row["topic"] = "cdc.heartbeat"
        elif rows and rng.random() < 0.08:
            row = rng.choice(rows) | {"msg_time": row["msg_time"]}
        topic_partition = row["topic"], rng.randrange(2)
        offsets[topic_partition] = offsets.get(topic_partition, 0) + rng.choice(
            [1] * 20 + [2, 5, 1 << 18]
        )
        rows.append(
            row
            | {
                "msg_partition": topic_partition[1],
                "msg_offset": offsets[topic_partition],
            }
        )
    rows += rng.choices(rows, k=150)
    return sorted(
        rows, key=lambda row: (row["msg_time"], row["msg_partition"], row["msg_offset"])
    )
