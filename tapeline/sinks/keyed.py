"""A Parquet table with a primary key, supporting upserts and deletes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, lit

from tapeline.catalog import Columns
from tapeline.operators.ranges import build_range_filter
from tapeline.operators.ranking import latest_by
from tapeline.operators.sequences import SERIAL_BLOCK_SIZE
from tapeline.sinks.parquet import AppendTable, SnapshotVersion, RollingTable
from tapeline.sinks.searched import SortedRunTable
from tapeline.workspace import Folder

VERSION = "_version"
DELETED = "_deleted"
_SEED = "seed"
_MAX_BATCHES = 8192

# A running stream deletes its own older snapshots, but retains this many because readers may still be using them.
_RETAINED_SNAPSHOTS = 3

# Above this size in bytes, it is worth running two small jobs to avoid shuffling the snapshot.
LARGE_SNAPSHOT = 1 << 26

# Maximum number of ids to broadcast, about 100 MB as a hash table.
BROADCAST_IDS = 1 << 21

_RowFilter = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A merge-on-read table consisting of a snapshot and a changelog.

    Write cost is proportional to the batch size; an upsert only appends to the changelog. Every row has a
    version, an array of integers, and the highest version per key wins regardless of arrival order. Deletes
    are kept as tombstones, so a late-arriving older change cannot restore a deleted row.

    Every ``compact_every`` batches, the changelog is compacted into a new snapshot if it is at least
    half the size of the current one or has too many folders to list quickly.

    For tables used in per-batch lookups, set ``sort_by`` to the lookup key.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Columns,
        keys: Sequence[str],
        sort_by: str | None = None,
        compact_every: int = 32,
    ):
        self.folder = folder
        self.columns = columns
        self.keys = list(keys)
        self._sort_by = sort_by
        self._compact_every = compact_every
        self._stored = columns | {VERSION: "array<bigint>", DELETED: "boolean"}
        self._snapshot = RollingTable(
            folder / "snapshot", self._stored, _RETAINED_SNAPSHOTS, sort_by
        )

    def _current(self) -> tuple[SnapshotVersion, AppendTable]:
        """Return the latest snapshot and its changelog, which stay consistent under a concurrent compaction."""
        snapshot = self._snapshot.newest()
        folder = self.folder / "changes" / f"since={snapshot.number:010d}"
        if self._sort_by:
            return snapshot, SortedRunTable(folder, self._stored, self._sort_by)
        return snapshot, AppendTable(folder, self._stored)

    def _versioned(
        self, df: DataFrame, version: Column, deleted: Column | None
    ) -> DataFrame:
        deleted = lit(False) if deleted is None else deleted
        return df.select(
            *self.columns,
            version.cast("array<bigint>").alias(VERSION),
            deleted.alias(DELETED),
        )

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from ``df``, one row per key, unless it exists. Any change supersedes a seed row."""
        snapshot, changelog = self._current()
        if not snapshot.number and not changelog.batch_count():
            self._snapshot.replace(self._versioned(df, array(), None), _SEED)

    def has_batch(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` was written since the last compaction, as the latest batch always is."""
        _, changelog = self._current()
        return changelog.has_batch(batch_id)

    def upsert(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        version: Column | None = None,
        deleted: Column | None = None,
    ) -> int:
        """Atomically upsert ``df``, deleting the rows for which ``deleted`` is true.

        Without ``version``, the write supersedes all earlier writes and ``df`` must have unique keys.
        """
        if batch_id and self.has_batch(batch_id):
            return 0
        # Compact before the write, never after, so a replay of the latest batch can still be detected.
        if self._is_due_for_compaction():
            self.compact()
        snapshot, changelog = self._current()
        if version is None:
            version = lit([snapshot.number, changelog.batch_count()])
        return changelog.append(self._versioned(df, version, deleted), batch_id)

    def _is_due_for_compaction(self) -> bool:
        snapshot, changelog = self._current()
        batch_count = changelog.batch_count()
        if batch_count == 0 or batch_count % self._compact_every:
            return False
        return (
            batch_count >= _MAX_BATCHES
            or 2 * changelog.folder.size() >= snapshot.size()
        )

    def read_versions(self, key_filter: _RowFilter | None = None) -> DataFrame:
        """Return the highest version of each key, including tombstones.

        ``key_filter`` is applied before the merge to allow predicate pushdown.
        """
        snapshot, changelog = self._current()
        snapshot_df = self._snapshot.read(snapshot)
        changes_df = changelog.read()
        if key_filter:
            snapshot_df = key_filter(snapshot_df)
            changes_df = key_filter(changes_df)
        changed_keys_df = changes_df.select(*self.keys).distinct()
        if (
            not key_filter
            and self.keys == ["id"]
            and changelog.batch_count()
            and snapshot.size() > LARGE_SNAPSHOT
        ):
            changed_keys_df = _prune_ids(changed_keys_df, snapshot_df)
        unchanged_df = snapshot_df.join(changed_keys_df, self.keys, "left_anti")
        # Any change supersedes a seed row, so only compacted snapshots need a version comparison.
        if snapshot.batch != _SEED:
            changes_df = changes_df.unionByName(
                snapshot_df.join(changed_keys_df, self.keys, "left_semi")
            )
        return unchanged_df.unionByName(latest_by(changes_df, self.keys, VERSION))

    def read(self, key_filter: _RowFilter | None = None) -> DataFrame:
        """Return the current rows, optionally restricted by ``key_filter``."""
        return (
            self.read_versions(key_filter).filter(~col(DELETED)).select(*self.columns)
        )

    def read_batch(self, batch_id: str) -> DataFrame:
        """Return the rows upserted by the latest write, identified by ``batch_id``."""
        _, changelog = self._current()
        return (
            changelog.read_batch(batch_id).filter(~col(DELETED)).select(*self.columns)
        )

    def compact(self) -> None:
        """Merge the changelog into a new snapshot to speed up reads."""
        df = self.read_versions()
        self._snapshot.replace(
            df.repartitionByRange(self._sort_by, *self.keys) if self._sort_by else df
        )


def _prune_ids(ids_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Filter ``ids_df`` to the snapshot's id ranges, adding a broadcast hint if the result is small enough.

    Most changes affect rows created after the snapshot, so this usually avoids shuffling it.
    """
    in_range_df = ids_df.filter(
        build_range_filter(snapshot_df, "id", SERIAL_BLOCK_SIZE)
    )
    return (
        broadcast(in_range_df) if in_range_df.count() <= BROADCAST_IDS else in_range_df
    )
