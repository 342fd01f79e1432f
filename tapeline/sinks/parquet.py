"""Tables stored as folders of Parquet files.

Each write is staged in a hidden folder and committed with a single rename, so readers never see a
partial write and a failed job leaves the table unchanged. Files are immutable. As with Spark's
streaming checkpoints, the file system must support atomic folder renames; object stores that do
not are rejected. A table supports one writer at a time.

A write may include a ``batch_id``. Writing the same batch again is a no-op, which makes these
tables exactly-once streaming sinks.
"""

import logging
import uuid
from collections import deque
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from tapeline.catalog import Columns, to_ddl
from tapeline.sources.archive import stream_files
from tapeline.workspace import Folder

log = logging.getLogger(__name__)

_VERSION_PREFIX = "edition="


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    return (
        spark.range(0)
        .selectExpr(
            *[f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()]
        )
        .limit(0)
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from the given values."""
    return spark.range(1, numPartitions=1).select(
        *[lit(value).alias(name) for name, value in values.items()]
    )


class _ParquetTable:
    """Base class for Parquet tables. ``sort_by`` sorts each file, so filters on that column skip most pages."""

    def __init__(
        self,
        folder: Folder,
        columns: Columns,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ):
        self.folder = folder
        self.columns = columns
        self.partition_by = partition_by
        self.sort_by = sort_by

    def _stage(self, df: DataFrame) -> tuple[Folder, int]:
        """Write ``df`` to a new hidden staging folder and return the folder and the row count."""
        self.folder.require_atomic_rename()
        df = df.select(*self.columns)
        if self.sort_by:
            df = df.sortWithinPartitions(self.sort_by)
        staging = self.folder / f"_staging-{uuid.uuid4().hex}"
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(
            staging.path, partitionBy=self.partition_by
        )
        row_count = observation.get["rows"]
        log.info("wrote %d rows for %s", row_count, self.folder.path)
        return staging, row_count

    def _commit(self, df: DataFrame, folder_name: str) -> int:
        staging, row_count = self._stage(df)
        staging.rename(self.folder / folder_name)
        return row_count

    def _load(self, folders: Sequence[Folder]) -> DataFrame:
        if not folders:
            return create_empty_df(self.folder.spark, self.columns)
        read_options = (
            {"basePath": self.folder.path}
            if self.partition_by
            else {"recursiveFileLookup": "true"}
        )
        reader = self.folder.spark.read.schema(to_ddl(self.columns)).options(
            **read_options
        )
        return reader.parquet(*[folder.path for folder in folders]).select(
            *self.columns
        )


class AppendTable(_ParquetTable):
    """An append-only table with one ``batch=<id>`` folder per write, readable by any Parquet reader."""

    def has_batch(self, batch_id: str) -> bool:
        return (self.folder / f"batch={batch_id}").exists()

    def batch_count(self) -> int:
        return self.folder.count("batch=")

    def append(self, rows: DataFrame, batch_id: str | None = None) -> int:
        """Append ``rows``, creating the table if needed, and return the number of rows written."""
        if batch_id:
            return (
                0
                if self.has_batch(batch_id)
                else self._commit(rows, f"batch={batch_id}")
            )
        staging, row_count = self._stage(rows)
        if row_count or not self.batch_count():
            staging.rename(self.folder / f"batch=once-{uuid.uuid4().hex}")
        else:
            # Avoid committing an empty batch when there are no new rows.
            staging.remove()
        return row_count

    def read(self) -> DataFrame:
        return self._load([self.folder] if self.folder.exists() else [])

    def read_batch(self, batch_id: str) -> DataFrame:
        """Return the rows appended by ``batch_id``."""
        return self._load([self.folder / f"batch={batch_id}"])

    def read_stream(self, **options: str) -> DataFrame:
        """Stream the table's rows as their writes are committed."""
        return stream_files(
            self.folder.spark,
            self.folder.path,
            self.columns,
            recursiveFileLookup="true",
            **options,
        )


class SnapshotVersion(NamedTuple):
    """A version of a snapshot table, numbered from 1. A table that was never written has version 0 and no folder."""

    number: int
    batch: str
    folder: Folder | None

    def size(self) -> int:
        """Return the total file size in bytes."""
        return self.folder.size() if self.folder else 0


class SnapshotTable(_ParquetTable):
    """A versioned table where each write stores a full snapshot in a new ``edition=<number>-<batch>`` folder."""

    def versions(self) -> list[Folder]:
        """Return all version folders, oldest first."""
        return [self.folder / name for name in self.folder.names(_VERSION_PREFIX)]

    def newest(self) -> SnapshotVersion:
        folder_names = self.folder.names(_VERSION_PREFIX)
        if not folder_names:
            return SnapshotVersion(0, "", None)
        version_number, _, batch_id = (
            folder_names[-1].removeprefix(_VERSION_PREFIX).partition("-")
        )
        return SnapshotVersion(
            int(version_number), batch_id, self.folder / folder_names[-1]
        )

    def has_batch(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` wrote the latest version."""
        return self.newest().batch == batch_id

    def replace(self, df: DataFrame, batch_id: str | None = None) -> int:
        """Write ``df`` as the latest version and return the number of rows written."""
        latest = self.newest()
        return (
            0
            if batch_id == latest.batch
            else self._commit(
                df, f"{_VERSION_PREFIX}{latest.number + 1:010d}-{batch_id or 'full'}"
            )
        )

    def read(self, version: SnapshotVersion | None = None) -> DataFrame:
        """Read the given ``version``, defaulting to the latest."""
        folder = (version or self.newest()).folder
        return self._load([folder] if folder else [])


class RollingTable(SnapshotTable):
    """A snapshot table with version retention, for streams that overwrite it repeatedly.

    Retains the latest ``keep`` versions written by this instance for slow readers and deletes its
    older ones. Versions from earlier runs are never deleted.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Columns,
        keep: int = 100,
        sort_by: str | None = None,
    ):
        super().__init__(folder, columns, sort_by=sort_by)
        self._keep = keep
        self._written: deque[Folder] = deque()

    def _commit(self, df: DataFrame, folder_name: str) -> int:
        row_count = super()._commit(df, folder_name)
        self._written.append(self.folder / folder_name)
        if len(self._written) > self._keep:
            self._written.popleft().remove()
        return row_count


class PartitionedTable(_ParquetTable):
    """A table with Hive-style partitioning on ``partition_by``, readable by any Parquet reader."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the partitions present in ``df``, one at a time, and return the number of rows written.

        The previous files are kept under ``_replaced``, which readers ignore. A failure between the
        two renames leaves one partition missing until the write is rerun.
        """
        staging, row_count = self._stage(df)
        backup_folder = (
            self.folder / "_replaced" / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
        for partition in staging.names(f"{self.partition_by}="):
            if (self.folder / partition).exists():
                (self.folder / partition).rename(backup_folder / partition)
            (staging / partition).rename(self.folder / partition)
        staging.remove()
        return row_count

    def read(self) -> DataFrame:
        return self._load([self.folder] if self.folder.exists() else [])


def publish(
    df: DataFrame, folder: Folder, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as the latest version of the snapshot table in ``folder`` and return the written rows."""
    table = SnapshotTable(folder, dict(df.dtypes), partition_by)
    table.replace(df)
    return table.read()
