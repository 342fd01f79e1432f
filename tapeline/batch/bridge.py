"""Bridge stage: replicate a store table to its relational mirror."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from tapeline.operators.mirroring import first_null_column, find_rows_to_insert
from tapeline.sinks.connector import Table
from tapeline.sinks.parquet import AppendTable, publish
from tapeline.workspace import Folder

COPY_METRICS = ("rows_read", "inserted", "ignored", "mirror_rows")


def insert_or_ignore(
    store: DataFrame, mirror: Table, key: str | None = "id", unique: Sequence[str] = ()
) -> dict[str, int]:
    """Append non-conflicting store rows to the mirror and return the ``COPY_METRICS``.

    First write wins: existing mirror rows are never updated. With a ``key`` the copy is idempotent,
    so a rerun inserts only the missing rows, even after an interruption.
    """
    is_full_load = (
        isinstance(mirror, AppendTable) and not mirror.folder.exists() and not unique
    )
    inserted = mirror.append(find_rows_to_insert(store, mirror.read(), key, unique))
    # A new Parquet mirror receives every row, so reuse the write count and avoid merging a keyed store twice.
    rows_read, mirror_rows = (
        (inserted, inserted) if is_full_load else (store.count(), mirror.read().count())
    )
    return dict(
        zip(
            COPY_METRICS,
            (rows_read, inserted, rows_read - inserted, mirror_rows),
            strict=True,
        )
    )


def quarantine_invalid_rows(
    df: DataFrame,
    required: Sequence[str],
    folder: Folder,
    observation: Observation | None = None,
    *metrics: Column
) -> tuple[DataFrame, DataFrame]:
    """Write rows with a null ``required`` column to the table in ``folder`` and return (valid, quarantined) rows.

    ``reason`` names the first null column. A single such row would roll back an entire database copy.
    If ``observation`` is given, the same pass records the ``refused`` and ``rows_read`` counts and the
    aggregate ``metrics`` over all input rows.
    """
    flagged_df = df.withColumn("reason", first_null_column(required))
    if observation is not None:
        flagged_df = flagged_df.observe(
            observation,
            count("reason").alias("refused"),
            count("*").alias("rows_read"),
            *metrics
        )
    return df.filter(first_null_column(required).isNull()), publish(
        flagged_df.filter("reason IS NOT NULL"), folder
    )
