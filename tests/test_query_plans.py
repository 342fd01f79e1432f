"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

from tapeline.catalog import RECENT_TRADES
from tapeline.functions.epochs import DAY, HALF_HOUR
from tapeline.operators.envelopes import extract_created_rows
from tapeline.operators.joins import join_summary
from tapeline.operators.mirroring import SMALL_KEY_COUNT, find_rows_to_insert
from tapeline.operators.tickers import compute_rolling_ticker
from tapeline.operators.topics import deduplicate_messages
from tapeline.plans import market, store_health
from tapeline.sinks.keyed import KeyedTable
from tapeline.sources.archive import read_messages, read_mirror, read_store
from tapeline.workspace import Folder
from tests.compare import collect_sorted
from tests.made_up import MIDNIGHT, generate_edge_case_tables, write_tables


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def spark_without_broadcast(spark):
    """Return a new session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_envelope_is_parsed_once_without_shuffle(spark, odd_dir):
    plan = get_executed_plan(
        extract_created_rows(
            read_messages(spark_without_broadcast(spark), odd_dir, RECENT_TRADES),
            RECENT_TRADES,
        )
    )
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan
    assert "EqualTo(topic,cdc.market.recent_trades)" in plan
    assert "ReadSchema: struct<topic:string,value:binary>" in plan


def test_deduplication_shuffles_values_once_and_never_as_partition_key(spark, odd_dir):
    plan = get_executed_plan(
        deduplicate_messages(read_messages(spark_without_broadcast(spark), odd_dir))
    )
    shuffle_inputs = re.findall(r"Exchange .*\n(.*)", plan)
    assert (
        len(shuffle_inputs) == 3
        and sum("value#" in line for line in shuffle_inputs) == 1
    )
    assert not re.search("Exchange .*value#", plan)


def test_bridge_reads_only_mirror_ids_and_joins_only_within_id_range(spark, odd_dir):
    store_df, mirror_df = (
        read(spark_without_broadcast(spark), odd_dir, RECENT_TRADES)
        for read in (read_store, read_mirror)
    )
    non_join_plan, _, join_plan = get_executed_plan(
        find_rows_to_insert(store_df, mirror_df, "id")
    ).partition("SortMergeJoin")
    assert "GreaterThan(id," in non_join_plan and "Exchange" not in non_join_plan
    assert (
        "LessThanOrEqual(id," in join_plan
        and "ReadSchema: struct<id:bigint>" in join_plan
    )


def test_bridge_avoids_row_shuffle_when_large_mirror_has_few_missing_rows(spark):
    store_df = spark.range(3 * SMALL_KEY_COUNT).withColumn("note", lit("wide"))
    missing_df = find_rows_to_insert(
        store_df, store_df.filter("id % 1000000 != 63"), "id"
    )
    assert not re.search(r"\bExchange", get_executed_plan(missing_df))
    assert collect_sorted(missing_df.select("id")) == [
        (i * 1_000_000 + 63,) for i in range(4)
    ]


@pytest.mark.parametrize(("most_ids", "broadcast"), [(10, True), (9, False)])
def test_changed_snapshot_ids_are_broadcast_only_within_threshold(
    spark, folder, monkeypatch, most_ids, broadcast
):
    monkeypatch.setattr("tapeline.sinks.keyed.LARGE_SNAPSHOT", 0)
    monkeypatch.setattr("tapeline.sinks.keyed.BROADCAST_IDS", most_ids)
    session = spark_without_broadcast(spark)
    table = KeyedTable(
        Folder(session, folder.path), {"id": "bigint", "note": "string"}, ["id"]
    )
    table.seed(session.range(100).withColumn("note", lit("old")))
    table.upsert(session.range(90, 500).withColumn("note", lit("new")))
    assert ("Broadcast" in get_executed_plan(table.read())) == broadcast
    assert collect_sorted(table.read()) == [
        (row_id, "old" if row_id < 90 else "new") for row_id in range(500)
    ]


def test_last_ten_trades_applies_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        get_executed_plan(market.last_ten_trades(spark, odd_dir)),
    )


@pytest.mark.parametrize("n_trades", [4_000, 20_000])
def test_rolling_ticker_partition_size_stays_bounded_as_input_grows(
    spark, fine_blocks, monkeypatch, n_trades
):
    monkeypatch.setattr(
        "tapeline.operators.tickers.TRADES_PER_TASK", 200, raising=False
    )
    session = spark_without_broadcast(spark)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    trades_df = session.range(n_trades).selectExpr(
        "string(id % 10) AS symbol",
        "id DIV 10 AS trade_id",
        f"id DIV 10 * {DAY // 250} AS time",
        "2D price",
        "1D qty",
    )
    tickers = (
        compute_rolling_ticker(trades_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in tickers).values()) < 1000
    expected_windows = [
        (max(0, trade_id - 250), trade_id, min(trade_id, 250) + 1)
        for trade_id in range(n_trades // 10)
    ]
    assert Counter(
        (row.first_id, row.last_id, row["count"]) for row in tickers
    ) == Counter(expected_windows * 10)


def spark_with_low_skew_threshold(spark):
    """Return a new session with the AQE skewed partition threshold lowered to 10 KB."""
    session = spark_without_broadcast(spark)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def test_join_summary_splits_skewed_partition(spark):
    skewed_df = (
        spark_with_low_skew_threshold(spark)
        .range(50_000, numPartitions=8)
        .withColumn("key", expr("IF(id % 10 > 0, 0, id)"))
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_trade_coverage_splits_skewed_partition(spark, tmp_path):
    tables = generate_edge_case_tables()
    base_trade = {"symbol": "HOT", "price": 100.0, "time": MIDNIGHT - 100 * HALF_HOUR}
    tables["recent_trades"] += [
        base_trade | {"id": -n, "trade_id": n, "qty": n**0.5} for n in range(1, 30_000)
    ]
    coverage_df = store_health.trade_coverage(
        spark_with_low_skew_threshold(spark), write_tables(tmp_path, tables)
    )
    assert coverage_df.collect() and "skew=true" in get_executed_plan(coverage_df)
