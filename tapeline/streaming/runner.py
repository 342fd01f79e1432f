"""Start and monitor streaming queries."""

import logging
import math
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapeline.sinks.connector import Table
from tapeline.sinks.keyed import KeyedTable
from tapeline.workspace import Folder, session_defaults

log = logging.getLogger(__name__)

# Unless the session overrides these, keep state in RocksDB on executor disks rather than on the heap,
# checkpoint only each batch's changes, and skip the lookup before each write that row counting requires.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# availableNow queries unload their state stores on commit instead of leaving them open on the executors.
_CATCH_UP_DEFAULTS = _STATE_DEFAULTS | {
    "spark.sql.streaming.stateStore.unloadOnCommit": "true"
}

_POLL_SECONDS = 0.02


@dataclass
class _RecurringQuery:
    """A query that is rerun periodically via ``start``, with a ``caught_up`` callback after each run."""

    start: Callable[[], StreamingQuery]
    caught_up: Callable[[], object]
    due: float = math.inf


@dataclass
class Streams:
    """A group of concurrent streaming queries whose tables and checkpoints are stored in ``folder``.

    Exiting the ``with`` block waits for all queries. If one fails, the others are stopped and its
    error is raised. Without ``every``, each query processes the available data and terminates; with a
    trigger interval such as '10 seconds' it runs until stopped.
    """

    folder: Folder
    every: str | None = None
    queries: list[StreamingQuery] = field(default_factory=list)
    _cycles: dict[str, _RecurringQuery] = field(default_factory=dict)

    def __enter__(self) -> "Streams":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            if error is None:
                self._wait_for_all()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. Use this instead of ``StreamingQuery.stop``, which makes a query appear caught up."""
        self._cycles = {}
        for query in list(self.queries):
            query.stop()

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        write: Callable[[DataFrame, str], object],
        written: Callable[[str], bool],
        mode: str = "append",
        caught_up: Callable[[], object] | None = None,
    ) -> None:
        """Call ``write(batch_df, batch_id)`` for every micro-batch for which ``written(batch_id)`` is false.

        ``batch_id`` combines the query id and the batch number, so it stays the same when Spark replays
        a batch after a crash, and changes when a query restarts without its checkpoint.

        Batch size limits split a backlog by file or partition, not by time. Work that depends on
        arrival order therefore belongs in the ``caught_up`` callback, which runs whenever the query has
        processed all data available at some point in time, across all files or partitions.
        """

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if query_id is None:
                raise RuntimeError(
                    "the query's id is unknown here; PySpark must run in pinned thread mode"
                )
            batch_id = f"{query_id}-{batch_number:010d}"
            if written(batch_id):
                # Force evaluation: stateful operators commit their state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
                log.info(
                    "stream %s had written batch %d before it was stopped",
                    name,
                    batch_number,
                )
            else:
                start_time = time.monotonic()
                write(batch_df, batch_id)
                log.info(
                    "stream %s wrote batch %d in %.1f s",
                    name,
                    batch_number,
                    time.monotonic() - start_time,
                )

        def start_query() -> StreamingQuery:
            is_long_running = self.every and not caught_up
            trigger = (
                {"processingTime": self.every}
                if is_long_running
                else {"availableNow": True}
            )
            writer = (
                df.writeStream.foreachBatch(process_batch)
                .outputMode(mode)
                .trigger(**trigger)
            )
            # A query copies the session configuration when it starts.
            with session_defaults(
                df.sparkSession,
                _STATE_DEFAULTS if is_long_running else _CATCH_UP_DEFAULTS,
            ):
                return writer.start(
                    checkpointLocation=(self.folder / "checkpoints" / name).path
                )

        self.queries.append(query := start_query())
        if caught_up:
            self._cycles[query.id] = _RecurringQuery(start_query, caught_up)
        log.info("started stream %s as query %s", name, query.id)

    def append(self, name: str, df: DataFrame, table: Table) -> None:
        """Append every row of the stream to ``table``."""
        self.each_batch(name, df, table.append, table.has_batch)

    def upsert(self, name: str, aggregated_df: DataFrame, table: KeyedTable) -> None:
        """Upsert the changed rows of a streaming aggregation into ``table`` after each micro-batch."""
        self.each_batch(
            name, aggregated_df, table.upsert, table.has_batch, mode="update"
        )

    def _wait_for_all(self) -> None:
        while self.queries or (self.every and self._cycles):
            time.sleep(_POLL_SECONDS)
            for query in [query for query in self.queries if not query.isActive]:
                query.awaitTermination()
                self.queries.remove(query)
                if recurring := self._cycles.get(query.id):
                    recurring.caught_up()
                    recurring.due = time.monotonic() + self._pause_seconds()
            for recurring in [
                recurring
                for recurring in self._cycles.values()
                if recurring.due < time.monotonic()
            ]:
                recurring.due = math.inf
                self.queries.append(recurring.start())

    def _pause_seconds(self) -> float:
        trigger_class = self.folder.spark._jvm.org.apache.spark.sql.streaming.Trigger
        return (
            trigger_class.ProcessingTime(self.every).intervalMs() / 1000
            if self.every
            else math.inf
        )
