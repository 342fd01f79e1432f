"""An append-only table for streaming lookups whose cost does not grow with the number of batches."""

import uuid
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import takewhile

from pyspark.sql import DataFrame

from tapeline.catalog import Columns
from tapeline.operators.ranges import compute_covering_ranges
from tapeline.operators.sequences import SERIAL_BLOCK_SIZE
from tapeline.sinks.journal import Entry, Journal
from tapeline.sinks.parquet import AppendTable
from tapeline.workspace import Folder

MERGED_AT_ONCE = 8

# Runs above this size are sealed and never merged again. Their key ranges are recorded so most lookups skip them.
SEALED_BYTES = 1 << 28

Ranges = Sequence[tuple[int, int]]


class SortedRunTable(AppendTable):
    """An append-only table that keeps compacted copies of its ``batch=`` folders, sorted by ``sort_by``.

    Compaction is tiered: eight batches merge into a sorted run, eight runs into a larger one, and so on.
    A journal tracks the few runs that together hold each row exactly once, so reads list and open nothing
    else. The merged runs and the journal are hidden from other Parquet readers, which see only the batches.
    """

    def __init__(self, folder: Folder, columns: Columns, sort_by: str):
        super().__init__(folder, columns, sort_by=sort_by)
        self._journal = Journal(folder / "_journal")
        self._entry = cache(self._journal.read)

    def _state(self) -> Entry:
        """Return the unsealed ``runs`` with batch counts, total ``batches``, and the last ``sealed`` entry number.

        A batch is journaled before it is written, so the last run may not exist.
        """
        state = self._journal.last()
        if state is None:
            runs = [[name, 1] for name in self.folder.names("batch=")]
            return {"runs": runs, "batches": len(runs), "sealed": 0}
        runs = state["runs"]
        batch_count = state["batches"]
        if runs and not (self.folder / runs[-1][0]).exists():
            runs, batch_count = runs[:-1], batch_count - 1
        return {"runs": runs, "batches": batch_count, "sealed": state["sealed"]}

    def batch_count(self) -> int:
        return self._state()["batches"]

    def append(self, rows: DataFrame, batch_id: str | None = None) -> int:
        batch_id = batch_id or f"once-{uuid.uuid4().hex}"
        if self.has_batch(batch_id):
            return 0
        state = self._tidied(self._state())
        state |= {
            "runs": [*state["runs"], [f"batch={batch_id}", 1]],
            "batches": state["batches"] + 1,
        }
        if state != self._journal.last():
            self._journal.add(state)
        return super().append(rows, batch_id)

    def _tidied(self, state: Entry) -> Entry:
        """Repeatedly seal the last run if it is large, or else merge its tier if full, and return the new state."""
        while runs := state["runs"]:
            last_run, run_batch_count = runs[-1]
            tier_runs = dict(
                takewhile(lambda run: run[1] <= run_batch_count, reversed(runs))
            )
            if (self.folder / last_run).size() > SEALED_BYTES:
                df = self._load([self.folder / last_run])
                ranges = compute_covering_ranges(df, self.sort_by, SERIAL_BLOCK_SIZE)
                has_nulls = not df.filter(df[self.sort_by].isNull()).isEmpty()
                run_stats = {
                    "run": last_run,
                    "ranges": ranges,
                    "has_nulls": has_nulls,
                    "before": state["sealed"],
                }
                state = state | {"runs": runs[:-1], "sealed": len(self._journal) + 1}
                self._journal.add(state | {"seal": run_stats})
            elif len(tier_runs) >= MERGED_AT_ONCE:
                df = self._load([self.folder / name for name in tier_runs])
                merged_run = f"_runs/{uuid.uuid4().hex}"
                df.orderBy(self.sort_by).write.parquet((self.folder / merged_run).path)
                state = state | {
                    "runs": [
                        *runs[: -len(tier_runs)],
                        [merged_run, sum(tier_runs.values())],
                    ]
                }
                self._journal.add(state)
            else:
                break
        return state

    def _seals(self, entry_number: int) -> Iterator[Entry]:
        while entry_number:
            yield (run_stats := self._entry(entry_number)["seal"])
            entry_number = run_stats["before"]

    def read(self, ranges: Ranges | None = None) -> DataFrame:
        """Return all rows or, given ``ranges``, a superset of those whose ``sort_by`` is null or in one of them."""

        def should_scan(run_stats: Entry) -> bool:
            overlaps = (
                low <= end and start <= high
                for low, high in run_stats["ranges"]
                for start, end in ranges or ()
            )
            return ranges is None or run_stats["has_nulls"] or any(overlaps)

        state = self._state()
        sealed_runs = [
            run_stats["run"]
            for run_stats in self._seals(state["sealed"])
            if should_scan(run_stats)
        ]
        return self._load(
            [
                self.folder / name
                for name in [*sealed_runs, *(name for name, _ in state["runs"])]
            ]
        )
