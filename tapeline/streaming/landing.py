"""Continuous ingestion of API responses as their files land."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from tapeline.catalog import Columns
from tapeline.functions.numbers import floor_div
from tapeline.operators.payloads import (
    REJECT_COLUMNS,
    Feed,
    get_rejected_responses,
    extract_feed_rows,
    parse_responses,
)
from tapeline.operators.sequences import (
    SERIAL_BLOCK_SIZE,
    SUM,
    RunningAggregate,
    with_running_aggregates,
)
from tapeline.parallel import Outcome, run_in_parallel
from tapeline.sinks.connector import Table
from tapeline.sinks.journal import Journal
from tapeline.sinks.parking import BufferedSink
from tapeline.sinks.parquet import AppendTable
from tapeline.sinks.searched import SortedRunTable
from tapeline.sinks.unseen import not_yet_in
from tapeline.streaming.runner import Streams
from tapeline.workspace import Folder, cached

LEDGER_COLUMNS: Columns = {
    "response_id": "bigint",
    "endpoint": "string",
    "symbol": "string",
    "rows_loaded": "bigint",
}


class ResponseLoader:
    """Loads each response into its feed's table exactly once and records its row count in a ``ledger``.

    Invalid responses go to the ``rejects`` table. A failing sink does not block the others: its rows
    are buffered under ``parked`` until it recovers. If ``first_id`` is set, each table's rows get a
    sequential ``id`` starting at that value, in response order, like a database serial column.

    The ledger is written last, so a batch replayed after a crash selects the same responses and
    ids. Each table skips batches it has already committed.
    """

    def __init__(
        self, folder: Folder, sinks: Mapping[Feed, Table], first_id: int | None = None
    ):
        self.ledger = SortedRunTable(folder / "ledger", LEDGER_COLUMNS, "response_id")
        self._feeds = list(sinks)
        self._first_id = first_id
        self._ids = Journal(folder / "next_ids")
        tables = {feed.name: table for feed, table in sinks.items()}
        tables["rejects"] = AppendTable(folder / "rejects", REJECT_COLUMNS)
        self._sinks = {
            name: BufferedSink(table, folder / "parked" / name)
            for name, table in tables.items()
        }

    def start(self, streams: Streams, responses: DataFrame) -> None:
        for sink in self._sinks.values():
            sink.catch_up()
        streams.each_batch("responses", responses, self._write, self.ledger.has_batch)

    def outcomes(self) -> list[Outcome]:
        """Return the ``error`` blocking each table's pending rows, or None if the table is up to date."""
        return [
            {"table_name": name, "error": sink.error}
            for name, sink in self._sinks.items()
        ]

    def _write(self, batch_df: DataFrame, batch_id: str) -> None:
        new_responses = not_yet_in(self.ledger, batch_df, ["response_id"]).distinct()
        with cached(parse_responses(new_responses, *self._feeds), eager=True) as parsed:
            table_dfs = self._rows(parsed, batch_id) | {
                "rejects": get_rejected_responses(parsed)
            }
            run_in_parallel(
                parsed.sparkSession,
                lambda name: self._sinks[name].append(table_dfs[name], batch_id),
                table_dfs,
            )
            self.ledger.append(
                parsed.withColumnRenamed("good_entries", "rows_loaded"), batch_id
            )

    def _rows(self, parsed: DataFrame, batch_id: str) -> dict[str, DataFrame]:
        if self._first_id is None:
            return {
                feed.name: extract_feed_rows(
                    parsed, feed, ["response_id", *feed.extras]
                )
                for feed in self._feeds
            }
        row_offset = RunningAggregate(SUM, col("good_entries"), inclusive=False)
        block = floor_div(col("response_id"), SERIAL_BLOCK_SIZE)
        first_ids = self._reserve_ids(parsed, batch_id)
        table_dfs = {}
        for feed in self._feeds:
            feed_responses = parsed.filter(col("endpoint") == feed.endpoint)
            with_offsets = with_running_aggregates(
                feed_responses, ["endpoint"], "response_id", block, before=row_offset
            )
            row_id = (
                first_ids[feed.endpoint] + zeroifnull("before") + col("place")
            ).alias("id")
            table_dfs[feed.name] = extract_feed_rows(
                with_offsets, feed, [row_id, "response_id", *feed.extras]
            )
        return table_dfs

    def _reserve_ids(self, parsed: DataFrame, batch_id: str) -> dict[str, int]:
        """Reserve an id range per endpoint for this batch and return the first id of each range."""
        last_entry = self._ids.last() or {"batch": None, "next": {}}
        if last_entry["batch"] == batch_id:
            return last_entry["first"]
        row_counts = dict(
            parsed.filter("good_entries > 0")
            .groupBy("endpoint")
            .sum("good_entries")
            .collect()
        )
        first_ids = {
            feed.endpoint: max(self._first_id, last_entry["next"].get(feed.endpoint, 0))
            for feed in self._feeds
        }
        next_ids = {
            endpoint: first_id + row_counts.get(endpoint, 0)
            for endpoint, first_id in first_ids.items()
        }
        self._ids.add(
            {
                "batch": batch_id,
                "first": first_ids,
                "next": last_entry["next"] | next_ids,
            }
        )
        return first_ids
