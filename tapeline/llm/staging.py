"""Staging of intermediate results between passes over a corpus."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tapeline.workspace import Folder, materialize, scratch_folder, session_defaults

# Below this input size, slicing is not worth the overhead of the extra jobs.
SLICE_BYTES = 1 << 28

_EMPTY_SLICE = "none"


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each write's shuffle files as soon as the write finishes."""
    return session_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder so they survive executor loss, and clean up their shuffle files."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def choose_slice_count(n_bytes: int, max_slices: int) -> int:
    """Return the number of slices for ``n_bytes`` of text. Once ``max_slices`` is reached, slices grow instead."""
    return max(1, min(max_slices, math.ceil(n_bytes / SLICE_BYTES)))


@dataclass(frozen=True)
class _Slices:
    folder: Folder
    schema: str

    def _read(self, partition_dir: Folder) -> DataFrame:
        return partition_dir.spark.read.schema(self.schema).parquet(partition_dir.path)

    def add(self, rows: DataFrame, slice_id: Column) -> None:
        """Append ``rows``, partitioned by ``slice_id``. Rows with a null ``slice_id`` are read back by ``rest``."""
        sliced_df = rows.withColumn(
            "slice", coalesce(slice_id.cast("string"), lit(_EMPTY_SLICE))
        )
        sliced_df.write.partitionBy("slice").parquet(self.folder.path, mode="append")

    def rest(self) -> DataFrame:
        partition_dir = self.folder / f"slice={_EMPTY_SLICE}"
        return (
            self._read(partition_dir)
            if partition_dir.exists()
            else partition_dir.spark.createDataFrame([], self.schema)
        )

    def drain(self) -> Iterator[DataFrame]:
        """Yield each non-empty slice. Advancing the iterator deletes the slice, so write its results first."""
        for name in self.folder.names("slice="):
            if name != f"slice={_EMPTY_SLICE}":
                yield self._read(self.folder / name)
                (self.folder / name).remove()


@contextmanager
def scratch_slices(spark: SparkSession, schema: str) -> Iterator[_Slices]:
    """Yield a scratch table that is consumed slice by slice, keeping one slice's shuffle files on disk at a time."""
    with shuffle_cleanup(spark), scratch_folder(spark) as folder:
        yield _Slices(folder, schema)
