"""Buffer failed writes so that one table's outage does not block a stream with multiple sinks."""

import logging

from pyspark.sql import DataFrame

from tapeline.parallel import format_error
from tapeline.sinks.connector import Table
from tapeline.sinks.journal import Journal
from tapeline.sinks.parquet import AppendTable
from tapeline.workspace import Folder

log = logging.getLogger(__name__)


class BufferedSink:
    """A sink that appends to ``table``, buffering failed batches in ``folder`` and retrying them in order.

    ``error`` holds the reason batches are pending, or None if there are none.
    """

    def __init__(self, table: Table, folder: Folder):
        self.error: str | None = None
        self._table = table
        self._folder = folder
        self._journal = Journal(folder / "_journal")

    def _waiting(self) -> list[str]:
        return (self._journal.last() or {}).get("waiting", [])

    def _offer(self, df: DataFrame, batch_id: str) -> bool:
        try:
            self._table.append(df, batch_id)
        except Exception as error:
            log.exception("batch %s waits in %s", batch_id, self._folder.path)
            self.error = format_error(error)
        else:
            self.error = None
        return self.error is None

    def catch_up(self) -> bool:
        """Retry the pending batches and return whether all of them were written."""
        pending_batches = self._waiting()
        while pending_batches:
            batch_id, *pending_batches = pending_batches
            if not self._offer(
                self._folder.spark.read.parquet(
                    (self._folder / f"batch={batch_id}").path
                ),
                batch_id,
            ):
                return False
            self._journal.add({"waiting": pending_batches})
        return True

    def append(self, rows: DataFrame, batch_id: str) -> None:
        if (
            not (self.catch_up() and self._offer(rows, batch_id))
            and batch_id not in self._waiting()
        ):
            AppendTable(self._folder, dict(rows.dtypes)).append(rows, batch_id)
            self._journal.add({"waiting": [*self._waiting(), batch_id]})
