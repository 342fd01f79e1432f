"""Tests for polling a mocked exchange API. No network requests are made."""

import io
import json
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from tapeline.deployment import Deployment, SettingsError
from tapeline.sources import http_get
from tapeline.sources.exchange import build_requests
from tests.compare import collect_sorted

BASE_URL = "https://exchange.example"


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (
            addinfourl(io.BytesIO(b"caf\xc3\xa9 \xff"), {}, BASE_URL, 200),
            (200, "café \ufffd"),
        ),
        (
            HTTPError(BASE_URL, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_status_and_body_without_raising(
    monkeypatch, outcome, expected
):
    def fake_urlopen(url, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(http_get.request, "urlopen", fake_urlopen)
    assert http_get.get(BASE_URL, 1) == expected


def test_build_requests_covers_every_endpoint_and_symbol(spark):
    first_run, second_run = (
        build_requests(spark, BASE_URL + "/", ["HOT", "Ü&1"], run_id).collect()
        for run_id in (7, 8)
    )
    assert len({(request.endpoint, request.symbol) for request in first_run}) == 10
    assert len({request.response_id for request in first_run + second_run}) == 20
    assert f"{BASE_URL}/api/v3/depth?limit=10&symbol=%C3%9C%261" in {
        request.url for request in first_run
    }


def test_polled_responses_are_landed_and_loaded(spark, tmp_path, folder, monkeypatch):
    def fake_get(url, timeout):
        if "/ticker/price" in url:
            return 200, json.dumps({"price": "2.5"})
        return (None, None) if "/depth" in url else (503, "down")

    monkeypatch.setattr(http_get, "get", fake_get)
    settings = {
        "work_dir": folder.path,
        "exchange": {"url": BASE_URL, "symbols": ["HOT", "COLD"], "connections": 2},
        "responses": {"path": f"{tmp_path}/landing"},
        "source": {"path": f"{tmp_path}/source/${{table}}"},
    }
    deployment = Deployment(spark, settings)
    assert [deployment.poll() for _ in range(2)] == [{"requests": 10, "failed": 8}] * 2
    deployment.extract()
    prices_df = spark.read.parquet(f"{tmp_path}/source/latest_prices").filter(
        "time IS NOT NULL"
    )
    assert (
        collect_sorted(prices_df.select("symbol", "price"))
        == [("COLD", 2.5)] * 2 + [("HOT", 2.5)] * 2
    )
    reject_counts_df = (
        spark.read.parquet((folder / "rejects").path).groupBy("status", "body").count()
    )
    assert collect_sorted(reject_counts_df) == [(None, None, 4), (503, "down", 12)]


def test_poll_completes_when_all_requests_fail(spark, tmp_path, folder):
    exchange = {"url": "unknown-scheme://exchange.example", "symbols": ["HOT"]}
    settings = {
        "work_dir": folder.path,
        "exchange": exchange,
        "responses": {"path": f"{tmp_path}/landing"},
    }
    assert Deployment(spark, settings).poll() == {"requests": 5, "failed": 5}


def test_poll_requires_symbols(spark):
    with pytest.raises(SettingsError, match="no symbols"):
        Deployment(spark, {"exchange": {"url": BASE_URL}}).poll()
