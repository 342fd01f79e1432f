"""Tests for the ML models: features and labels against reference SQL, holdout accuracy and look-ahead leakage."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tapeline.functions.epochs import HALF_HOUR, MINUTE
from tapeline.learning.regimes import RegimeModel
from tapeline.plans import models
from tests.compare import read_reports, collect_sorted, fetch_sql_rows
from tests.made_up import MIDNIGHT, micros_to_datetime, write_tables

HOLDOUT_VOLUMES_SQL = """-- uses: candles
    SELECT own.symbol, own.open_time, ln(1 + own.volume) AS actual, ln(1 + earlier.volume) AS baseline
    FROM candles AS own
    JOIN candles AS earlier ON earlier.symbol = own.symbol AND earlier.open_time = own.open_time - INTERVAL 30 MINUTES
    QUALIFY 5 * (rank() OVER (ORDER BY own.open_time) - 1) >= 4 * count(*) OVER ()"""

HOLDOUT_BOOKS_SQL = """-- uses: snapshots
    SELECT symbol, update_id, (close_price > (best_bid + best_ask) / 2)::INTEGER AS label
    FROM (SELECT *, time_bucket(INTERVAL 30 MINUTES, captured_at) + INTERVAL 30 MINUTES AS open_time FROM snapshots)
    JOIN (
        SELECT symbol, make_timestamp(open_time) AS open_time, arg_max(close_price, id) AS close_price
        FROM klines WHERE isfinite(close_price) AND close_price > 0 GROUP BY ALL
    ) USING (symbol, open_time)
    WHERE best_bid + best_ask IS NOT NULL
    QUALIFY 5 * (rank() OVER (ORDER BY captured_at) - 1) >= 4 * count(*) OVER ()"""


def query_reference_rows(data_dir: str, query: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in fetch_sql_rows(data_dir, query))


def make_candles(
    symbol: str, half_range: float, volumes: list[float], first_id: int = 0
) -> list[dict]:
    """Build synthetic candles with highs and lows ``half_range`` away from a price of 100."""
    prices = {
        "open_price": 100.0,
        "high_price": 100 + half_range,
        "low_price": 100 - half_range,
        "close_price": 100.0,
    }
    return [
        {
            "id": first_id + i,
            "symbol": symbol,
            "open_time": MIDNIGHT + i * HALF_HOUR,
            "volume": volume,
            **prices,
        }
        for i, volume in enumerate(volumes)
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize(("tables", "worst_ratio"), [("large", 0.95), ("odd", 1.0)])
def test_volume_forecast_beats_last_value_baseline(
    spark, data_dirs, folder, tables, worst_ratio
):
    scored = collect_sorted(
        models.learn_volume_forecast(spark, data_dirs[tables], folder.path)
    )
    expected = query_reference_rows(data_dirs[tables], HOLDOUT_VOLUMES_SQL)
    assert [row[:2] for row in scored] == [row[:2] for row in expected]
    assert np.allclose([row[2:4] for row in scored], [row[2:] for row in expected])

    actual, baseline, predicted = np.array([row[2:] for row in scored]).T
    rmses = [
        math.sqrt(np.mean((forecast - actual) ** 2))
        for forecast in (predicted, baseline)
    ]
    assert rmses[0] <= worst_ratio * rmses[1]
    [metrics] = read_reports(folder.path, "volume_forecast")
    assert [metrics["model_rmse"], metrics["baseline_rmse"]] == pytest.approx(rmses)


def test_volume_forecast_uses_only_earlier_candles(spark, tmp_path):
    def run_forecast(name: str, volumes: list[float]) -> dict[int, float]:
        data_dir = write_tables(
            tmp_path / name, {"klines": make_candles("HOT", 1.0, volumes)}
        )
        scored = models.learn_volume_forecast(spark, data_dir).collect()
        return {
            (row.open_time - micros_to_datetime(MIDNIGHT))
            // timedelta(minutes=30): row.predicted
            for row in scored
        }

    rng = random.Random(4)
    volumes = [rng.lognormvariate(3, 1) for _ in range(100)]
    original = run_forecast("plain", volumes)
    perturbed = run_forecast("changed", volumes[:90] + [1e6] * 10)
    assert sorted(
        period
        for period in original
        if perturbed[period] == pytest.approx(original[period])
    ) == list(range(81, 91))


def test_book_direction_model_meets_auc_threshold(spark, large_dir, folder):
    scored = collect_sorted(models.learn_book_direction(spark, large_dir, folder.path))
    assert [row[:3] for row in scored] == query_reference_rows(
        large_dir, HOLDOUT_BOOKS_SQL
    )

    labels, probabilities = np.array([row[2:] for row in scored]).T
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    auc = (
        1
        + np.sign(
            np.subtract.outer(probabilities[labels == 1], probabilities[labels == 0])
        ).mean()
    ) / 2
    assert auc >= 0.6
    assert read_reports(folder.path, "book_direction")[0]["auc"] == pytest.approx(
        auc, abs=0.005
    )


def test_edge_case_order_books_get_labels_and_valid_probabilities(spark, tmp_path):
    """Score synthetic order books with extreme quantities, including crossed and one-sided books."""
    rng = random.Random(6)
    levels = [
        {
            "symbol": "HOT",
            "update_id": update_id,
            "side": side,
            "captured_at": MIDNIGHT + update_id // 2 * 15 * MINUTE,
        }
        | {
            "price": rng.choice([99.0, 100.0, 101.0, math.nan]),
            "quantity": rng.choice([1e-300, 2.0, 1e300, None]),
        }
        for update_id in range(200)
        for side in ("bid", "ask", "bid", "ask", "BID")
    ]
    book_rows = [level | {"id": row_id} for row_id, level in enumerate(levels)]
    data_dir = write_tables(
        tmp_path,
        {"order_book": book_rows, "klines": make_candles("HOT", 1.0, [0.0] * 45)},
    )
    scored = collect_sorted(models.learn_book_direction(spark, data_dir))
    assert (
        [row[:3] for row in scored]
        == query_reference_rows(data_dir, HOLDOUT_BOOKS_SQL)
        != []
    )
    assert all(0 <= row[3] <= 1 for row in scored)


def within_cluster_sum_of_squares(points: np.ndarray, cluster_ids: np.ndarray) -> float:
    return float(
        (
            (
                points
                - pd.DataFrame(points).groupby(cluster_ids).transform("mean").to_numpy()
            )
            ** 2
        ).sum()
    )


def reference_k_means(points: np.ndarray, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    for _ in range(3):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                rng.choice(points, 1, p=squared_distances / squared_distances.sum()),
            ]
        )
    for _ in range(20):
        cluster_ids = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = pd.DataFrame(points).groupby(cluster_ids).mean().to_numpy()
    return cluster_ids


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["large", "sample", "odd"])
def test_regime_clustering_cost_is_close_to_reference_k_means(
    spark, data_dirs, folder, tables
):
    labelled_df = models.learn_candle_regimes(spark, data_dirs[tables], folder.path)
    rows = collect_sorted(labelled_df)
    expected = query_reference_rows(
        data_dirs[tables],
        """-- uses: candles
        SELECT symbol, open_time, ln(close_price / open_price), ln(high_price / low_price),
            ln(1 + volume / avg(volume) OVER (PARTITION BY symbol))
        FROM candles WHERE volume > 0""",
    )
    features = np.array([row[2:5] for row in rows])
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert np.allclose(features, [row[2:] for row in expected])

    points = (features - features.mean(axis=0)) / features.std(axis=0)
    best_cost = min(
        within_cluster_sum_of_squares(points, reference_k_means(points, seed))
        for seed in range(10)
    )
    assert (
        within_cluster_sum_of_squares(points, np.array([row[5] for row in rows]))
        <= 1.1 * best_cost
    )
    assert (
        collect_sorted(RegimeModel.load(folder / "regime_model").label(labelled_df))
        == rows
    )


def test_identical_candles_form_single_regime(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"klines": make_candles("HOT", 1.0, [5.0] * 6)})
    assert (
        collect_sorted(models.learn_candle_regimes(spark, data_dir).select("regime"))
        == [(0,)] * 6
    )


def test_bad_tick_detection_uses_per_symbol_volatility(spark, tmp_path):
    noon = MIDNIGHT + 24 * HALF_HOUR
    # Synthetic trades as (symbol, time, price, expected flag reason).
    cases = [
        ("CALM", noon, 100.15, None),
        ("CALM", noon, 106.0, "outlier"),
        ("calm ", noon, 94.0, "outlier"),
        ("WILD", noon, 106.0, None),
        ("WILD", noon, 1000.0, "outlier"),
        ("CALM", noon + 4000 * HALF_HOUR, 106.0, None),
        ("CALM", noon // 1000, 100.0, "bad_time"),
        ("CALM", noon, math.nan, "bad_price"),
        (None, None, None, "bad_price"),
        ("UNLISTED", noon, 5.0, None),
    ]
    trades = [
        dict(id=row_id, symbol=case[0], time=case[1], price=case[2])
        for row_id, case in enumerate(cases)
    ]
    prices = [
        dict(id=row_id, symbol="CALM", time=noon, price=text)
        for row_id, text in enumerate(["100", "10.0"])
    ]
    klines = make_candles("CALM", 0.1, [5.0] * 48) + make_candles(
        "WILD", 3.0, [5.0] * 48, first_id=100
    )
    klines[3]["high_price"] = 1000.0
    data_dir = write_tables(
        tmp_path, {"recent_trades": trades, "latest_prices": prices, "klines": klines}
    )

    flagged_price, *flagged_trades = collect_sorted(
        models.learn_bad_ticks(spark, data_dir).drop("score")
    )
    assert flagged_price == (
        "latest_prices",
        1,
        "CALM",
        micros_to_datetime(noon),
        10.0,
        100.0,
        "outlier",
    )
    assert [(row[1], row[-1]) for row in flagged_trades] == [
        (row_id, case[3]) for row_id, case in enumerate(cases) if case[3]
    ]


def test_flagged_trades_match_window_median_outliers(spark, large_dir):
    """The model never compares trades with each other, so the window median is an independent check."""
    deviations = query_reference_rows(
        large_dir,
        """SELECT id, abs(ln(price / median(price) OVER burst)) AS away
        FROM recent_trades WHERE isfinite(price) AND price > 0 AND time > 1e15 AND symbol IS NOT NULL
        WINDOW burst AS (PARTITION BY symbol, time // 300000000)
        QUALIFY count(DISTINCT trade_id) OVER burst >= 5""",
    )
    outlier_ids = {row_id for row_id, deviation in deviations if deviation > 0.05}
    inlier_ids = {row_id for row_id, deviation in deviations if deviation < 0.01}
    flagged_ids = {
        row.id
        for row in models.learn_bad_ticks(spark, large_dir).collect()
        if row[0] == "recent_trades"
    }
    assert len(flagged_ids & outlier_ids) >= 0.85 * len(outlier_ids) > 0
    assert len(flagged_ids & inlier_ids) <= 0.001 * len(inlier_ids)
