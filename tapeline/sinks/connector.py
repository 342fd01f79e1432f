"""Tables backed by any Spark data source, such as a wide-column store or a lakehouse format."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tapeline.catalog import Columns
from tapeline.workspace import cached


class Table(Protocol):
    """The table interface required by the load jobs, the change streams and the bridge."""

    def read(self) -> DataFrame:
        """Return all rows."""

    def has_batch(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` is known to be committed."""

    def append(self, rows: DataFrame, batch_id: str | None = None) -> int:
        """Append ``rows`` unless ``batch_id`` is already committed, and return the number of rows written."""


@dataclass(frozen=True, eq=False)
class ConnectorTable:
    """A table accessed through a Spark data source ``format`` and its ``options``.

    Executors write their partitions directly, so appends are not atomic and ignore ``batch_id``: a
    batch replayed after a crash is written again. This is safe in a store that upserts by key, and
    the bridge skips rows already written by an interrupted copy.
    """

    spark: SparkSession
    format: str
    columns: Columns
    options: Mapping[str, str] = field(repr=False)

    def read(self) -> DataFrame:
        """Read the configured columns. Fails if any of them is missing from the table."""
        return (
            self.spark.read.format(self.format)
            .options(**self.options)
            .load()
            .select(*self.columns)
        )

    def has_batch(self, batch_id: str) -> bool:
        return False

    def append(self, rows: DataFrame, batch_id: str | None = None) -> int:
        # Not every connector reports write metrics, so count the rows before writing.
        with cached(rows.select(*self.columns)) as cached_df:
            row_count = cached_df.count()
            cached_df.write.format(self.format).options(**self.options).mode(
                "append"
            ).save()
        return row_count
