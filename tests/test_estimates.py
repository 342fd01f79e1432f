"""Tests that compare the sketch-based jobs with exact, brute-force results."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tapeline.catalog import RECENT_TRADES
from tapeline.functions.epochs import DAY
from tapeline.plans import market, store_health, topic_health
from tests.compare import collect_sorted, fetch_sql_rows
from tests.made_up import (
    MIDNIGHT,
    micros_to_datetime,
    make_change_event,
    make_message,
    write_tables,
)

PARAMETRIZE_DATASETS = pytest.mark.parametrize("tables", ["large", "odd", "crowded"])


def generate_high_cardinality_trades() -> list[dict]:
    rng = random.Random(8)
    return [
        {
            "id": row_id,
            "symbol": "HOT",
            "trade_id": rng.randrange(150_000),
            "price": rng.lognormvariate(0, 3),
            "qty": 1.0,
            "time": MIDNIGHT + rng.randrange(-DAY, DAY),
        }
        for row_id in range(120_000)
    ]


def generate_heavy_hitter_messages() -> list[dict]:
    """Generate one partition with ids at 2% and just under 1% of its changes, among many ids that occur once."""
    rng = random.Random(9)
    ids = [1] * 20_000 + [2] * 1200 + [3] * 599 + list(range(4, 38_205))
    rng.shuffle(ids)
    sources = [
        {"ts_ms": MIDNIGHT // 1000 - int(rng.lognormvariate(6, 2)) + 50} for _ in ids
    ]
    events = [
        make_change_event("u", id=row_id) | {"source": source}
        for row_id, source in zip(ids, sources, strict=True)
    ]
    return [make_message(RECENT_TRADES, *entry) for entry in enumerate(events)]


@pytest.fixture(scope="module")
def data_dirs(data_dirs, tmp_path_factory) -> dict[str, str]:
    """Add a synthetic dataset with more values in one group than a sketch can represent exactly."""
    high_cardinality_tables = {
        "recent_trades": generate_high_cardinality_trades(),
        "change_messages": generate_heavy_hitter_messages(),
    }
    return data_dirs | {
        "crowded": write_tables(
            tmp_path_factory.mktemp("crowded"), high_cardinality_tables
        )
    }


def assert_within_half_a_percent_of_rank(
    sorted_values: list[float], estimates: dict[float, float]
) -> None:
    def value_at_rank(rank: int) -> float:
        return sorted_values[min(max(rank, 1), len(sorted_values)) - 1]

    for quantile, estimate in estimates.items():
        min_rank = math.floor((quantile - 0.005) * len(sorted_values))
        max_rank = math.ceil((quantile + 0.005) * len(sorted_values)) + 1
        assert value_at_rank(min_rank) <= estimate <= value_at_rank(max_rank)
    assert list(estimates.values()) == sorted(estimates.values())


@pytest.mark.side_by_side
@PARAMETRIZE_DATASETS
def test_trade_size_percentiles_are_within_rank_tolerance(spark, data_dirs, tables):
    query = "-- uses: trades\nSELECT symbol, list(price * qty) AS sizes FROM trades GROUP BY symbol"
    exact = {
        row["symbol"]: sorted(row["sizes"])
        for row in fetch_sql_rows(data_dirs[tables], query)
    }
    estimated = collect_sorted(market.approx_trade_sizes(spark, data_dirs[tables]))
    assert [row[:3] for row in estimated] == sorted(
        (symbol, len(sizes), sizes[-1]) for symbol, sizes in exact.items()
    )
    for symbol, _, _, p50, p90, p99 in estimated:
        assert_within_half_a_percent_of_rank(
            exact[symbol], {0.5: p50, 0.9: p90, 0.99: p99}
        )


@pytest.mark.side_by_side
@PARAMETRIZE_DATASETS
def test_change_lag_percentiles_are_within_rank_tolerance(spark, data_dirs, tables):
    query = """-- uses: positions
        SELECT topic, date_trunc('hour', msg_time) AS hour, list(epoch_us(msg_time) // 1000 - commit_ms) AS lags
        FROM positions WHERE commit_ms IS NOT NULL GROUP BY ALL"""
    exact = {
        (row["topic"], row["hour"]): sorted(row["lags"])
        for row in fetch_sql_rows(data_dirs[tables], query)
    }
    estimated = collect_sorted(topic_health.approx_change_lag(spark, data_dirs[tables]))
    assert [row[:4] for row in estimated] == sorted(
        (*key, len(lags), lags[-1]) for key, lags in exact.items()
    )
    for topic, hour, _, _, p50, p95, p99 in estimated:
        assert_within_half_a_percent_of_rank(
            exact[topic, hour], {0.5: p50, 0.95: p95, 0.99: p99}
        )


@pytest.mark.side_by_side
@PARAMETRIZE_DATASETS
def test_distinct_trade_estimates_are_within_five_percent(spark, data_dirs, tables):
    query = "SELECT symbol, trade_id, time FROM recent_trades WHERE COLUMNS(['symbol', 'trade_id', 'time']) IS NOT NULL"
    exact = defaultdict(list)
    for row in fetch_sql_rows(data_dirs[tables], query):
        for period in (micros_to_datetime(row["time"]).date().isoformat(), "all"):
            exact[row["symbol"], period].append(row["trade_id"])
    estimated = collect_sorted(
        store_health.approx_distinct_trades(spark, data_dirs[tables])
    )
    assert [row[:3] for row in estimated] == sorted(
        (*key, len(ids)) for key, ids in exact.items()
    )
    for symbol, period, _, distinct_count in estimated:
        assert distinct_count == pytest.approx(
            len(set(exact[symbol, period])), rel=0.05, abs=2
        )


def test_duplicate_trades_do_not_change_distinct_estimates(spark, tmp_path):
    def append_and_estimate(trades: list[dict]) -> list[tuple]:
        data_dir = write_tables(tmp_path, {"recent_trades": trades})
        return collect_sorted(
            store_health.approx_distinct_trades(spark, data_dir).drop("stored_rows")
        )

    trades = generate_high_cardinality_trades()
    assert append_and_estimate(trades) == append_and_estimate(
        [row | {"id": -1 - row["id"]} for row in trades[::3]]
    )


@pytest.mark.side_by_side
@PARAMETRIZE_DATASETS
def test_hot_rows_include_all_above_two_percent_and_none_below_one_percent(
    spark, data_dirs, tables
):
    changes = fetch_sql_rows(
        data_dirs[tables],
        "-- uses: changes\nSELECT table_name, msg_partition, id FROM changes",
    )
    exact = Counter(tuple(row.values()) for row in changes)
    partition_totals = Counter(key[:2] for key in exact.elements())
    estimated = {
        row[:3]: row[3:]
        for row in collect_sorted(
            topic_health.approx_hot_rows(spark, data_dirs[tables])
        )
    }

    def keys_with_min_share(min_share: float) -> set[tuple]:
        return {
            key
            for key, count in exact.items()
            if count >= min_share * partition_totals[key[:2]]
        }

    assert (
        set() < keys_with_min_share(0.02) <= set(estimated) <= keys_with_min_share(0.01)
    )
    for key, (count, total) in estimated.items():
        assert total == partition_totals[key[:2]]
        assert abs(count - exact[key]) <= 0.01 * total
