"""Incremental per-symbol trade totals that account for updates and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    floor,
    lit,
    log,
    struct,
    when,
)

from tapeline.catalog import Columns
from tapeline.functions.numbers import is_positive
from tapeline.operators.envelopes import DELETE
from tapeline.operators.ranges import build_range_filter
from tapeline.operators.ranking import latest_by
from tapeline.operators.sequences import SERIAL_BLOCK_SIZE
from tapeline.sinks.keyed import DELETED, VERSION, KeyedTable
from tapeline.sinks.parquet import RollingTable
from tapeline.streaming.ingest import write_changes
from tapeline.streaming.runner import Streams
from tapeline.workspace import cached

_ROW_COLUMNS: Columns = {"symbol": "string", "price": "double", "qty": "double"}
_SUM_COLUMNS: Columns = {
    "live_rows": "bigint",
    "volume": "double",
    "quote_volume": "double",
}


def _compute_deltas(latest_changes: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Return signed deltas for each id with a newer version: negative for the old row, positive for the new one."""
    previous_rows = stored_versions.select(
        "id", VERSION, when(~col(DELETED), struct(*_ROW_COLUMNS)).alias("former")
    )
    newer_changes = latest_changes.join(previous_rows, "id", "left").filter(
        col(VERSION).isNull() | (col("sequence") > col(VERSION))
    )
    rows_by_sign = create_map(
        lit(-1), "former", lit(1), when(col("op") != DELETE, struct(*_ROW_COLUMNS))
    )
    sign = col("sign")
    qty = col("qty")
    notional = col("price") * col("qty")
    return (
        newer_changes.select(explode(rows_by_sign).alias("sign", "row"))
        .select("sign", "row.*")
        .filter(
            col("symbol").isNotNull() & is_positive(col("price")) & is_positive(qty)
        )
        .select(
            "symbol",
            array(floor(log(1000.0, qty)), floor(log(1000.0, notional))).alias(
                "magnitude"
            ),
            sign.cast("bigint").alias("live_rows"),
            (sign * qty).alias("volume"),
            (sign * notional).alias("quote_volume"),
        )
    )


def start_symbol_totals(streams: Streams, changes: DataFrame) -> RollingTable:
    """Maintain a table of each symbol's live trade count, volume and quote volume from flattened CDC events.

    Each batch retracts the previous contribution of its ids and adds the new one, avoiding a full
    table aggregation. Running sums are bucketed by order of magnitude so that retracting an extreme
    outlier leaves no floating-point error in the sum of normal-sized trades.
    """
    trades_table = KeyedTable(
        streams.folder / "live_trades",
        {"id": "bigint"} | _ROW_COLUMNS,
        ["id"],
        sort_by="id",
    )
    subtotals = RollingTable(
        streams.folder / "subtotals",
        {"symbol": "string", "magnitude": "array<bigint>"} | _SUM_COLUMNS,
    )
    totals = RollingTable(
        streams.folder / "symbol_totals", {"symbol": "string"} | _SUM_COLUMNS
    )
    sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(latest_by(batch_df, ["id"], "sequence")) as latest_changes:
            range_filter = (
                build_range_filter(latest_changes, "id", SERIAL_BLOCK_SIZE)
                if trades_table.folder.exists()
                else lit(False)
            )
            stored_versions = trades_table.read_versions(
                lambda df: df.filter(range_filter).join(
                    latest_changes, "id", "left_semi"
                )
            )
            grouped = (
                _compute_deltas(latest_changes, stored_versions)
                .unionByName(subtotals.read())
                .groupBy("symbol", "magnitude")
            )
            subtotals.replace(
                grouped.agg(*sum_exprs).filter(col("live_rows") > 0), batch_id
            )
            totals.replace(subtotals.read().groupBy("symbol").agg(*sum_exprs), batch_id)
            # Write the trades last: until they are updated, a replayed batch computes the same deltas.
            write_changes(trades_table, latest_changes, batch_id)

    streams.each_batch(
        "symbol_totals",
        changes.select("id", *_ROW_COLUMNS, "op", "sequence"),
        write_batch,
        trades_table.has_batch,
    )
    return totals
