"""Data quality checks and cleaning for store tables, where overlapping polls insert duplicates with new ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    expr,
    greatest,
    lit,
    lower,
    trim,
    try_subtract,
    upper,
    when,
    zeroifnull,
)

from tapeline.catalog import TableSpec
from tapeline.functions.epochs import MILLISECOND, SECOND, from_micros
from tapeline.functions.numbers import is_positive, number_from_text
from tapeline.operators.ranking import latest_by

# Epoch microseconds passed this value in 2001. Smaller timestamps are assumed to use a coarser unit.
MIN_EPOCH_MICROS = 10**15

# Maps the lowercase order book side labels used by feeds to their canonical names.
_SIDE_ALIASES = {"bid": "bid", "buy": "bid", "ask": "ask", "sell": "ask"}


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the given columns is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def numeric_column(table: TableSpec, column: str) -> Column:
    """Return a store table's price or amount column as a number, parsing it if stored as a string."""
    return (
        number_from_text(col(column)) if column in table.numeric_text else col(column)
    )


def normalize_symbol() -> Column:
    """Trim and uppercase the symbol to match the exchange's format."""
    return upper(trim("symbol"))


def find_unnormalized_symbols(df: DataFrame) -> DataFrame:
    """Return symbols that differ from their normalized form, with their row counts and id ranges."""
    symbol_stats = df.groupBy("symbol").agg(
        count("*").alias("stored_rows"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return symbol_stats.select(
        "symbol", normalize_symbol().alias("usual_symbol"), *symbol_stats.columns[1:]
    ).filter(col("symbol") != col("usual_symbol"))


def clean_rows(df: DataFrame, table: TableSpec) -> DataFrame:
    """Fix unambiguous data errors and list the changed columns in the ``mended_columns`` array.

    Normalizes symbols and sides, and converts a timestamp to microseconds if it is only plausible
    as milliseconds (2001 to 2286). Prices are never modified, and no rows are dropped.
    """

    def normalize_timestamp(name: str) -> Column:
        min_millis = MIN_EPOCH_MICROS // MILLISECOND
        return when(
            col(name).between(min_millis, 10 * min_millis), col(name) * MILLISECOND
        ).otherwise(col(name))

    cleaned_cols = {"symbol": normalize_symbol()} | {
        name: normalize_timestamp(name) for name in table.times
    }
    if "side" in table.row:
        side_map = create_map(
            *[lit(name) for pair in _SIDE_ALIASES.items() for name in pair]
        )
        cleaned_cols["side"] = coalesce(side_map[lower(trim("side"))], "side")
    changed_cols = array_compact(
        array(*[when(value != col(name), name) for name, value in cleaned_cols.items()])
    )
    return df.withColumn("mended_columns", changed_cols).withColumns(cleaned_cols)


def compute_freshness(df: DataFrame, table: TableSpec) -> DataFrame:
    """Compute each symbol's ``newest_time`` and its lag in seconds behind the table's latest event.

    Symbols are normalized first so that a formatting error does not look like a stale feed.
    """
    valid_df = df.filter(~any_null(["symbol", table.event_time]))
    latest_times = valid_df.groupBy(normalize_symbol().alias("symbol")).agg(
        F.max(table.event_time).alias("newest")
    )
    lag_seconds = (
        try_subtract(latest_times.agg(F.max("newest")).scalar(), "newest") / SECOND
    )
    return latest_times.select(
        "symbol",
        from_micros("newest").alias("newest_time"),
        lag_seconds.alias("behind_seconds"),
    )


def count_quality_issues(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return one row of counts: total rows, rows with nulls, invalid prices, invalid times and duplicates."""
    is_valid_price = coalesce(
        is_positive(numeric_column(table, table.price)), lit(False)
    )
    has_key = ~any_null(table.natural_key)
    counts_by_key = df.groupBy(*table.natural_key).agg(
        count("*").alias("total_rows"),
        count_if(any_null(table.row)).alias("null_rows"),
        count_if(col(table.price).isNotNull() & ~is_valid_price).alias("bad_prices"),
        count_if(col(table.event_time) < MIN_EPOCH_MICROS).alias("bad_times"),
        when(has_key, count("*") - 1).alias("repeated_rows"),
    )
    count_cols = [
        name for name in counts_by_key.columns if name not in table.natural_key
    ]
    return counts_by_key.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    )


def deduplicate_by_natural_key(
    df: DataFrame, table: TableSpec, tracked_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the highest id per natural key, with the key's row count as ``copies``.

    If ``tracked_cols`` is given, ``revised`` flags keys whose duplicates differ in any of those
    columns. Rows with a null in the natural key are dropped.
    """
    aggregates = [count("*").alias("copies")]
    if tracked_cols:
        aggregates.append(
            greatest(
                lit(False), *[_has_multiple_values(name) for name in tracked_cols]
            ).alias("revised")
        )
    value_cols = [name for name in table.row if name not in table.natural_key]
    keyed_df = df.filter(~any_null(table.natural_key)).select(
        *table.natural_key, *value_cols
    )
    return latest_by(keyed_df, table.natural_key, "id", *aggregates)


def _has_multiple_values(column: str) -> Column:
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)
