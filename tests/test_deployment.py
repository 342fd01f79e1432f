"""Tests for the deployment stages and the CLI, using an in-memory Derby database in the Spark JVM."""

import tomllib
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tapeline.catalog import LATEST_PRICES, RECENT_TRADES
from tapeline.cli import main
from tapeline.deployment import Deployment, SettingsError
from tapeline.functions.epochs import DAY, to_micros
from tapeline.operators.envelopes import build_create_messages
from tapeline.operators.payloads import KLINES_FEED
from tapeline.sinks.jdbc import JdbcTable
from tapeline.sinks.parquet import SnapshotTable
from tests.compare import assert_matches_sql, collect_sorted
from tests.made_up import (
    MIDNIGHT,
    make_change_event,
    make_message,
    make_response,
    write_tables,
)


@pytest.fixture
def database() -> dict[str, str]:
    return {
        "format": "jdbc",
        "url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
    }


def test_extract_to_jdbc_is_idempotent(spark, odd_dir, folder, database):
    settings = {
        "work_dir": folder.path,
        "responses": {"path": f"{odd_dir}/api_responses.parquet"},
        "source": database | {"dbtable": "${table}"},
    }
    for _ in range(2):
        Deployment(spark, settings).extract()
    klines = JdbcTable(
        spark, KLINES_FEED.columns, {"url": database["url"], "dbtable": "klines"}
    )
    assert_matches_sql(klines.read(), odd_dir, "load_klines")


def test_create_events_replicate_through_external_store_to_jdbc_mirror(
    spark, tmp_path, folder, database
):
    events = [
        make_change_event("c", id=row_id, price=f"{row_id}.50") for row_id in range(100)
    ]
    events += [
        make_change_event("c", ts_ms=0, id=1, price="outranked"),
        make_change_event("u", ts_ms=9, id=2),
        make_change_event("c", price="no id"),
    ]
    messages = [
        make_message(LATEST_PRICES, *entry) | {"topic": "other.latest_prices"}
        for entry in enumerate(events)
    ]
    settings = {
        "work_dir": folder.path,
        "topic_prefix": "other.",
        "topics": {
            "path": write_tables(tmp_path, {"change_messages": messages})
            + "/change_messages.parquet"
        },
        "store": database | {"dbtable": "store_${table}"},
        "mirror": database | {"dbtable": "mirror_${table}", "numPartitions": 4},
    }
    deployment = Deployment(spark, settings)
    deployment.ingest()
    for expected_inserted in (100, 0):
        assert [result["inserted"] for result in deployment.bridge()] == [
            0,
            0,
            0,
            0,
            expected_inserted,
        ]

    options = {
        "url": database["url"],
        "dbtable": "mirror_latest_prices",
        "numPartitions": "4",
    }
    mirror_df = JdbcTable(spark, LATEST_PRICES.stored, options).read()
    assert collect_sorted(mirror_df.select("id", "price")) == [
        (row_id, f"{row_id}.50") for row_id in range(100)
    ]
    assert mirror_df.rdd.getNumPartitions() == 4


def test_row_rejected_by_mirror_does_not_block_other_rows(
    spark, tmp_path, folder, database
):
    messages = [
        make_message(LATEST_PRICES, i, make_change_event("c", id=i)) for i in range(5)
    ]
    settings = {
        "work_dir": folder.path,
        "topics": {
            "path": write_tables(tmp_path, {"change_messages": messages})
            + "/change_messages.parquet"
        },
        "store": {"path": f"{tmp_path}/store/${{table}}"},
        "mirror": database | {"dbtable": "${table}"},
    }
    mirror = JdbcTable(
        spark,
        LATEST_PRICES.stored,
        {"url": database["url"], "dbtable": LATEST_PRICES.name},
    )
    with mirror._transaction() as execute:
        execute(f'CREATE TABLE {mirror.name} ("id" BIGINT CHECK ("id" <> 3))')
    deployment = Deployment(spark, settings)
    deployment.ingest()
    for expected in ([4, 0, 1], [0, 4, 1]):
        result = deployment.bridge()[-1]
        assert [
            result[metric] for metric in ("inserted", "ignored", "refused")
        ] == expected
    assert collect_sorted(mirror.read().select("id")) == [(0,), (1,), (2,), (4,)]
    assert collect_sorted(
        SnapshotTable(folder / "turned_down" / mirror.name, {"id": "bigint"}).read()
    ) == [(3,)]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("unwrap", "stored", "reasons"),
    [(False, [1], ["not_json", "wrapped"]), (True, [1, 2], ["not_json"])],
)
def test_ingest_quarantines_unprocessable_messages(
    spark, tmp_path, folder, unwrap, stored, reasons
):
    values = [
        make_change_event("c", id=1),
        {"schema": {}, "payload": make_change_event("c", id=2)},
        "made-up junk",
        None,
    ]
    input_tables = {
        "change_messages": [
            make_message(LATEST_PRICES, *entry) for entry in enumerate(values)
        ]
    }
    settings = {
        "work_dir": folder.path,
        "unwrap": unwrap,
        "topics": {
            "path": write_tables(tmp_path, input_tables) + "/change_messages.parquet"
        },
        "store": {"format": "orc", "path": f"{tmp_path}/store/${{table}}"},
    }
    Deployment(spark, settings).ingest()
    assert (
        sorted(
            row.id
            for row in spark.read.orc(f"{tmp_path}/store/latest_prices").collect()
        )
        == stored
    )
    assert (
        sorted(
            row.reason
            for row in spark.read.parquet((folder / "quarantine").path).collect()
        )
        == reasons
    )


def test_view_drops_no_trades_with_wrapped_messages_and_batch_limit(
    spark, tmp_path, folder
):
    for i, event_time in enumerate(
        [MIDNIGHT + DAY, MIDNIGHT, MIDNIGHT + 1, MIDNIGHT + 2]
    ):
        trade = make_change_event(
            "c", id=i, symbol="HOT", trade_id=i, price=1.0, qty=1.0, time=event_time
        )
        write_tables(
            tmp_path,
            {
                "change_messages": [
                    make_message(
                        RECENT_TRADES, i, {"payload": trade}, arrived=event_time
                    )
                ]
            },
        )
    topics = {"path": f"{tmp_path}/change_messages.parquet", "maxFilesPerTrigger": 1}
    Deployment(
        spark,
        {
            "work_dir": folder.path,
            "topics": topics,
            "views": ["final_candles"],
            "unwrap": True,
        },
    ).watch()
    assert collect_sorted(
        spark.read.parquet((folder / "views/final_candles").path).select("num_trades")
    ) == [(3,)]


def test_redelivered_rows_reach_empty_mirror_exactly_once(spark, tmp_path, folder):
    trades = [
        {"id": trade_id, "price": "2.5", "qty": "1", "time": 1000}
        for trade_id in (70, 71, 72)
    ]
    responses = [
        make_response(2, "trades", trades[1:]),
        make_response(1, "trades", trades[:2]),
    ]
    responses.append(make_response(3, "trades", trades[:1]) | {"symbol": None})
    settings = {
        "work_dir": folder.path,
        "responses": {
            "path": write_tables(tmp_path, {"api_responses": responses})
            + "/api_responses.parquet"
        },
        "source": {"path": f"{tmp_path}/source/${{table}}"},
        "topics": {"path": f"{tmp_path}/topics", "maxFilesPerTrigger": 1},
        "store": {"format": "orc", "path": f"{tmp_path}/store/${{table}}"},
        "mirror": {"path": f"{tmp_path}/mirror/${{table}}"},
        "constraints": {
            "recent_trades": {"required": ["symbol"], "unique": ["symbol", "trade_id"]}
        },
    }
    deployment = Deployment(spark, settings)
    deployment.extract()
    source_df = spark.read.parquet(f"{tmp_path}/source/recent_trades").withColumn(
        "at", col("time")
    )
    for _ in range(2):
        messages_df = build_create_messages(
            source_df.withColumn("time", to_micros(col("at"))), RECENT_TRADES, "at"
        )
        messages_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/topics")
    deployment.ingest()
    assert deployment.bridge()[0]["refused"] == 2
    mirror_df = spark.read.parquet(f"{tmp_path}/mirror/recent_trades")
    assert collect_sorted(mirror_df.select("id", "trade_id")) == [
        (1, 70),
        (2, 71),
        (4, 72),
    ]


def test_settings_error_names_unknown_view(spark):
    with pytest.raises(SettingsError, match="no view candles;"):
        Deployment(spark, {"views": ["price_board", "candles"]}).watch()


def test_cli_reports_unreadable_deployment_file_as_settings_error(
    spark, tmp_path, capsys
):
    assert main(["bridge", str(tmp_path / "missing.toml")]) == 2
    assert "cannot read" in capsys.readouterr().err


def test_settings_error_names_missing_environment_variable(spark, folder, monkeypatch):
    monkeypatch.delenv("KAFKA_SERVERS", raising=False)
    example_settings = tomllib.loads(
        (Path(__file__).parents[1] / "deployment.example.toml").read_text()
    )
    with pytest.raises(SettingsError, match="KAFKA_SERVERS"):
        Deployment(spark, example_settings | {"work_dir": folder.path}).ingest()


def test_external_store_does_not_support_deletes(spark, odd_dir, folder, database):
    topics = {"path": f"{odd_dir}/change_messages.parquet"}
    with pytest.raises(SettingsError, match="cannot delete"):
        Deployment(
            spark,
            {
                "work_dir": folder.path,
                "all_changes": True,
                "topics": topics,
                "store": database,
            },
        ).ingest()


def test_cli_exits_nonzero_when_table_sync_fails(spark, tmp_path):
    trades_only_dir = write_tables(
        tmp_path, {RECENT_TRADES.name: [], f"mirror_{RECENT_TRADES.name}": []}
    )
    assert main(["run", "sync_all_tables", trades_only_dir]) == 1
