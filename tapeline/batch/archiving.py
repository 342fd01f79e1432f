"""Move old rows from a store table to an archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, unix_date

from tapeline.functions.epochs import from_epoch
from tapeline.operators.mirroring import find_rows_to_insert
from tapeline.sinks.parquet import AppendTable, SnapshotTable


def capture_date() -> Column:
    """Return the UTC capture date of a stored row, or null if unavailable."""
    return from_epoch("ts_ms", "ms").cast("date")


def move_old_rows(
    input_df: DataFrame, store: SnapshotTable, archive: AppendTable, cutoff_day: int
) -> dict[str, int]:
    """Archive rows captured before epoch day ``cutoff_day``, keep the rest in ``store``, and return both counts.

    Processes ``input_df`` plus any rows in ``store`` whose IDs are not in it. Already archived IDs are skipped
    and the store is overwritten last, so an interrupted run neither loses nor duplicates rows.
    """
    df = input_df
    if store.newest().number:
        df = input_df.unionByName(find_rows_to_insert(store.read(), input_df, "id"))
    if archive.batch_count():
        df = find_rows_to_insert(df, archive.read(), "id")
    is_expired = coalesce(unix_date(capture_date()) < cutoff_day, lit(False))
    # Rebalance to write few files per day while still splitting a skewed day across many tasks.
    expired_df = (
        df.filter(is_expired)
        .withColumn("capture_day", capture_date())
        .hint("rebalance", "capture_day")
    )
    archived_count = archive.append(expired_df)
    return {"archived": archived_count, "kept": store.replace(df.filter(~is_expired))}
