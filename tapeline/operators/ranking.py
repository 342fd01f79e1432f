"""Select the latest or top N rows per key. Both operators reduce each key before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import NumericType


def latest_by(
    df: DataFrame, keys: Sequence[str], version_col: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key, with ``aggregates`` appended as columns.

    ``version_col`` must not be null, and rows with the same key and version must be exact duplicates.
    """
    value_cols = [name for name in df.columns if name not in (*keys, version_col)]
    grouped = df.groupBy(*keys)
    max_version = F.max(version_col).alias(version_col)
    if all(
        isinstance(df.schema[name].dataType, NumericType)
        for name in (*value_cols, version_col)
    ):
        # Aggregating numeric columns individually allows a hash aggregate; a struct would force a sort.
        latest_df = grouped.agg(
            max_version,
            *[max_by(name, version_col).alias(name) for name in value_cols],
            *aggregates
        )
    else:
        latest_df = grouped.agg(
            max_version,
            max_by(struct(*value_cols), version_col).alias("_row"),
            *aggregates
        )
        latest_df = latest_df.select("*", "_row.*").drop("_row")
    return latest_df.select(*dict.fromkeys([*df.columns, *latest_df.columns]))


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit on the map side, so each task shuffles at most ``n`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
