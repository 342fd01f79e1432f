"""Load landed API responses into typed tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tapeline.operators.payloads import (
    Feed,
    is_successful,
    filter_by_feeds,
    get_rejected_responses,
    extract_feed_rows,
    parse_responses,
)
from tapeline.parallel import Outcome, try_run_all
from tapeline.sinks.connector import Table
from tapeline.sinks.parquet import AppendTable
from tapeline.sinks.widening import WideningTable
from tapeline.workspace import Folder, cached

LOAD_METRICS = ("responses", "failed", "empty_responses", "rows_loaded")


def feed_table(folder: Folder, feed: Feed, **extra_columns: str) -> Table:
    """Return the feed's Parquet table under ``folder``."""
    return (WideningTable.in_folder if feed.widens else AppendTable)(
        folder / feed.name, feed.columns | extra_columns
    )


def load_responses(
    responses: DataFrame, sinks: Mapping[Feed, Table], rejects_table: Table
) -> list[Outcome]:
    """Append each feed's valid entries to its sink, and invalid responses to ``rejects_table``.

    Responses are deduplicated, and all feeds share one scan. Returns one outcome per sink, including its
    ``LOAD_METRICS``, followed by the outcome for ``rejects_table``. A failed write records its error in
    its outcome and does not stop the other writes.
    """
    with cached(
        parse_responses(filter_by_feeds(responses, *sinks).distinct(), *sinks)
    ) as parsed_df:
        metrics_df = parsed_df.groupBy("endpoint").agg(
            struct(
                count("*").alias("responses"),
                count_if(~is_successful()).alias("failed"),
                count_if(is_successful() & (col("good_entries") == 0)).alias(
                    "empty_responses"
                ),
            )
        )
        counts = {
            endpoint: metrics.asDict() for endpoint, metrics in metrics_df.collect()
        }
        writes = {
            feed.name: (sink, extract_feed_rows(parsed_df, feed, feed.extras))
            for feed, sink in sinks.items()
        }
        writes["rejects"] = rejects_table, get_rejected_responses(parsed_df)
        tasks = {name: partial(_append, *write) for name, write in writes.items()}
        *feed_outcomes, rejects_outcome = try_run_all(parsed_df.sparkSession, tasks)
    zero_counts = dict.fromkeys(LOAD_METRICS, 0)
    return [
        *(
            zero_counts | counts.get(feed.endpoint, {}) | outcome
            for feed, outcome in zip(sinks, feed_outcomes, strict=True)
        ),
        rejects_outcome,
    ]


def _append(table: Table, rows: DataFrame) -> dict[str, int]:
    return {"rows_loaded": table.append(rows)}


def with_serial_ids(
    rows: DataFrame, key_cols: list[str], after: int, lanes: int = 1 << 16
) -> DataFrame:
    """Add a unique surrogate ``id`` greater than ``after`` to each row, like a database serial column.

    Rows are hashed on ``key_cols`` into ``lanes`` buckets, which are numbered independently with interleaved IDs.
    This avoids a single-partition window and keeps IDs deterministic across task retries.
    """
    row_index = (
        row_number().over(Window.partitionBy("_lane").orderBy(*key_cols)).cast("bigint")
        - 1
    )
    return (
        rows.withColumn("_lane", pmod(xxhash64(*key_cols), lit(lanes)))
        .withColumn("id", after + 1 + row_index * lanes + col("_lane"))
        .drop("_lane")
    )
