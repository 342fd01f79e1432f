"""Directories on the cluster's shared file system for job output, streaming checkpoints and scratch tables."""

import json
import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache
from urllib.parse import urlsplit
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Object stores where a directory rename is a non-atomic, file-by-file copy.
_OBJECT_STORE_SCHEMES = {
    "s3",
    "s3a",
    "s3n",
    "gs",
    "wasb",
    "wasbs",
    "oss",
    "cosn",
    "obs",
    "swift",
}

# Scratch directories created by this process that are pending cleanup.
_SCRATCH_FOLDERS: list["Folder"] = []

_SETTINGS_LOCKS: WeakKeyDictionary = WeakKeyDictionary()


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, with the scheme and authority that non-JVM readers need."""
        fs, hadoop_path = self._locate()
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.isFile(hadoop_path)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory is missing."""
        fs, hadoop_path = self._locate()
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName()).startswith(prefix)
        )

    def count(self, prefix: str) -> int:
        """Count the entries starting with ``prefix``. This is much cheaper than listing their names."""
        fs, pattern = (self / f"{prefix}*")._locate()
        return len(fs.globStatus(pattern))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        fs, hadoop_path = self._locate()
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def require_atomic_rename(self) -> None:
        """Raise ``OSError`` on file systems without atomic rename, where readers could see partial output."""
        default_fs = self.spark._jsc.hadoopConfiguration().get("fs.defaultFS")
        if (
            urlsplit(self.path).scheme or urlsplit(default_fs).scheme
        ) in _OBJECT_STORE_SCHEMES:
            raise OSError(
                f"{self.path} cannot be renamed atomically; write there through a lakehouse format"
            )

    def rename(self, target: "Folder") -> None:
        """Move the directory to ``target``, which must not exist."""
        fs, source = self._locate()
        _, destination = target._locate()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            raise OSError(
                f"could not rename {self.path} to {target.path}; is another job writing there?"
            )

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on a directory the caller has just created."""
        fs, hadoop_path = self._locate()
        fs.delete(hadoop_path, True)

    def read_text(self, name: str) -> str:
        fs, hadoop_path = (self / name)._locate()
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file in the directory. An existing file is never overwritten."""
        fs, hadoop_path = (self / name)._locate()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


def shared_folder(spark: SparkSession) -> Folder:
    """Return the shared checkpoint directory (``spark.checkpoint.dir``), which is optional only in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Folder(spark, path or _create_local_temp_folder())


@cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tapeline-")


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> Folder:
    """Return the job's output directory: ``out_dir`` if given, otherwise a new path under the shared directory."""
    folder = (
        Folder(spark, out_dir)
        if out_dir
        else shared_folder(spark) / f"tapeline-{uuid.uuid4().hex}"
    )
    log.info("writing to %s", folder.path)
    return folder


def _new_scratch_folder(spark: SparkSession) -> Folder:
    return shared_folder(spark) / f"tapeline-scratch-{uuid.uuid4().hex}"


def _written(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage: the rows are computed once regardless of reuse, and they survive
    executor loss. Downstream DataFrames may read the files lazily at any time, so they are retained until
    ``remove_scratch_tables`` is called.
    """
    _SCRATCH_FOLDERS.append(folder := _new_scratch_folder(rows.sparkSession))
    return _written(rows, folder)


def remove_scratch_tables(spark: SparkSession) -> None:
    """Delete this session's ``materialize`` output. DataFrames that depend on it can no longer be computed."""
    for folder in [folder for folder in _SCRATCH_FOLDERS if folder.spark is spark]:
        folder.remove()
        _SCRATCH_FOLDERS.remove(folder)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a temporary path under the shared directory and delete it on exit."""
    folder = _new_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def scratch_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit."""
    with scratch_folder(rows.sparkSession) as folder:
        yield _written(rows, folder)


@contextmanager
def session_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, holding a per-session lock until exit."""
    with _SETTINGS_LOCKS.setdefault(spark, threading.RLock()):
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist them on exit. Spark recomputes any lost partitions.

    ``eager`` populates the cache immediately, so that concurrent jobs do not each compute the same rows.
    """
    # Without this, a small batch would keep all shuffle partitions and be written as that many files.
    with session_defaults(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def report(folder: Folder, subject: str, **metrics: object) -> None:
    """Log a job's metrics and write them to a JSON file under ``reports``."""
    log.info(
        "%s: %s",
        subject,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    name = f"{subject}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json"
    (folder / "reports").write_text(
        name, json.dumps({"subject": subject, **metrics}) + "\n"
    )
