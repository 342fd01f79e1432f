"""Poll the exchange API from the executors. Responses are stored raw and parsed at load time."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, create_map, lit, posexplode, url_encode

from tapeline.catalog import RESPONSE_COLUMNS, to_ddl
from tapeline.sources import http_get

# Serialize the HTTP code with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(http_get)

# API path and fixed query parameters for each endpoint. The symbol is appended.
REQUEST_PATHS = {
    "price": "/api/v3/ticker/price?symbol=",
    "ticker": "/api/v3/ticker/24hr?type=MINI&symbol=",
    "klines": "/api/v3/klines?interval=30m&limit=10&symbol=",
    "trades": "/api/v3/trades?limit=10&symbol=",
    "depth": "/api/v3/depth?limit=10&symbol=",
}

_IDS_PER_RUN = 1_000_000


def build_requests(
    spark: SparkSession, base_url: str, symbols: Sequence[str], run_id: int
) -> DataFrame:
    """Build one request per symbol and endpoint, with a ``url`` and a ``response_id`` that increases across runs."""
    if len(symbols) * len(REQUEST_PATHS) > _IDS_PER_RUN:
        raise ValueError(
            f"a run has ids for {_IDS_PER_RUN} requests; split the symbols over several runs"
        )
    paths = create_map(*[lit(text) for pair in REQUEST_PATHS.items() for text in pair])
    request_index = col("number") * len(REQUEST_PATHS) + col("turn")
    return (
        spark.createDataFrame(list(enumerate(symbols)), "number bigint, symbol string")
        .select("*", posexplode(paths).alias("turn", "endpoint", "path"))
        .select(
            (run_id * _IDS_PER_RUN + request_index).alias("response_id"),
            lit(run_id).cast("bigint").alias("run_id"),
            "endpoint",
            "symbol",
            concat(lit(base_url.rstrip("/")), "path", url_encode("symbol")).alias(
                "url"
            ),
        )
    )


def fetch_responses(
    requests: DataFrame, max_connections: int, timeout: float
) -> DataFrame:
    """Fetch the response to every request, running up to ``max_connections`` requests concurrently.

    Failed and timed-out requests also produce a row. Every Spark action resends the requests, so
    write the result before using it.
    """
    get = http_get.get

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            responses = [
                (*get(url, timeout), datetime.now(UTC).replace(tzinfo=None))
                for url in pdf.pop("url")
            ]
            yield pdf.join(
                pd.DataFrame(responses, pdf.index, ["status", "body", "captured_at"])
            )

    return requests.repartition(max_connections, "response_id").mapInPandas(
        fetch_partition, to_ddl(RESPONSE_COLUMNS)
    )
