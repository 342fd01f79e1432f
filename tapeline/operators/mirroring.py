"""Replicate one keyed table into another and reconcile the two.

Keys are sequential, so rows loaded since the last sync fall outside the target's key ranges.
Those rows cannot match anything and bypass the join.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tapeline.functions.numbers import floor_div
from tapeline.operators.joins import union_all
from tapeline.operators.quality import any_null
from tapeline.operators.ranges import (
    compute_covering_ranges,
    build_range_filter,
    in_ranges,
)
from tapeline.operators.ranking import latest_by
from tapeline.operators.sequences import SERIAL_BLOCK_SIZE
from tapeline.workspace import materialize

# This many keys take 8 MB, small enough for Spark to broadcast automatically.
SMALL_KEY_COUNT = 1 << 20

_KEYS_PER_WORD = 64


def find_rows_to_insert(
    source: DataFrame,
    target: DataFrame,
    key: str | None,
    unique_columns: Sequence[str] = (),
    ranges: Sequence[tuple[int, int]] | None = None,
) -> DataFrame:
    """Return the rows added to ``target`` when ``source`` is inserted in key order and conflicts are ignored.

    ``key`` is the integer primary key of both tables, or None if no conflicts are possible.
    ``unique_columns`` is an additional unique constraint on the target, under which rows with a null
    never conflict. Only the constrained columns of ``target`` are read. Pass ``ranges`` covering all
    target keys to skip the scan that computes them.
    """
    if key is None:
        if unique_columns:
            raise ValueError(
                "a unique constraint needs a key, which decides the row that comes first"
            )
        return source
    if ranges is None:
        ranges = compute_covering_ranges(target, key, SERIAL_BLOCK_SIZE)
    in_range_rows = source.filter(in_ranges(key, ranges))
    out_of_range_rows = source.filter(~in_ranges(key, ranges))
    if sum(high - low + 1 for low, high in ranges) <= SMALL_KEY_COUNT:
        unmatched_rows = in_range_rows.join(target.select(key), key, "left_anti")
    else:
        unmatched_rows = _bitmap_anti_join(in_range_rows, target, key)
    new_rows = out_of_range_rows.unionByName(unmatched_rows)
    return (
        _resolve_unique_conflicts(new_rows, target, key, unique_columns)
        if unique_columns
        else new_rows
    )


def _bitmap_anti_join(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the ``source`` rows whose key is not in ``target``, without shuffling the many rows that match.

    Keys are compared as bitmaps with 64 keys per word. Words that contain a missing key are
    materialized, so Spark knows their size and broadcasts them if they are small enough.
    """
    word_index = floor_div(col(key), _KEYS_PER_WORD)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key, lit(_KEYS_PER_WORD)).cast("int")
    )
    source_bits = source.select(word_index.alias("_word"), bit_mask.alias("offered"))
    target_bits = target.select(word_index.alias("_word"), bit_mask.alias("held"))
    missing_mask = (
        bit_or("offered")
        .bitwiseAND(bitwise_not(zeroifnull(bit_or("held"))))
        .alias("_missing")
    )
    missing_words = materialize(
        union_all([source_bits, target_bits])
        .groupBy("_word")
        .agg(missing_mask)
        .filter(col("_missing") != 0)
    )
    return source.join(
        missing_words,
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_missing")) != 0),
        "left_semi",
    )


def _resolve_unique_conflicts(
    source: DataFrame, target: DataFrame, key: str, unique_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``unique_columns``, keeping the smallest key and dropping values already in ``target``.

    The target's values are included in the deduplication aggregate, so both steps share one shuffle.
    """
    # Rows with a null never conflict, so they are also grouped by key, which spreads them across partitions.
    candidates = source.withColumns(
        {
            "_alone": when(any_null(unique_columns), col(key)),
            "_earliest": bitwise_not(key),
        }
    )
    existing = (
        target.select(*unique_columns)
        .filter(~any_null(unique_columns))
        .withColumns({"_taken": lit(1), "_earliest": lit(0)})
    )
    deduplicated = latest_by(
        union_all([candidates, existing]),
        [*unique_columns, "_alone"],
        "_earliest",
        count("_taken").alias("_held"),
    )
    return deduplicated.filter(col("_held") == 0).select(*source.columns)


def differing_field_names(left: Column, right: Column, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of the ``fields`` that differ between two structs."""
    return concat_ws(
        ",", *[when(~left[name].eqNullSafe(right[name]), name) for name in fields]
    )


def compare_rows(store: DataFrame, mirror: DataFrame, key: str) -> DataFrame:
    """Return one row per key in either table, with the two sides as structs ``store`` and ``mirror``.

    ``status`` is 'equal', 'differs', 'only_store' or 'only_mirror', and ``differing_columns`` lists
    the mismatched columns. The comparison is null-safe, and NaN equals NaN.
    """
    value_columns = [name for name in store.columns if name != key]
    store_row = col("store")
    mirror_row = col("mirror")
    status = (
        when(mirror_row.isNull(), "only_store")
        .when(store_row.isNull(), "only_mirror")
        .when(store_row == mirror_row, "equal")
        .otherwise("differs")
    )
    store_structs = store.select(key, struct(*value_columns).alias("store"))
    in_mirror_ranges = build_range_filter(mirror, key, SERIAL_BLOCK_SIZE)
    joined = store_structs.filter(in_mirror_ranges).join(
        mirror.select(key, struct(*value_columns).alias("mirror")), key, "full"
    )
    return (
        union_all([joined, store_structs.filter(~in_mirror_ranges)])
        .withColumn("status", status)
        .withColumn(
            "differing_columns",
            when(
                col("status") == "differs",
                differing_field_names(store_row, mirror_row, value_columns),
            ),
        )
    )


def count_by_status(comparison: DataFrame) -> DataFrame:
    """Return one row with the key count for each comparison status."""
    status_by_count_column = {
        "equal_rows": "equal",
        "differing_rows": "differs",
        "only_store": "only_store",
        "only_mirror": "only_mirror",
    }
    return comparison.agg(
        *[
            count_if(col("status") == status).alias(name)
            for name, status in status_by_count_column.items()
        ],
        (count_if(col("status") != "equal") == 0).alias("in_sync"),
    )


def build_repair_actions(comparison: DataFrame, key: str) -> DataFrame:
    """Return the changes that sync a mirror: the store's row with an ``action`` of 'insert', 'update' or 'delete'."""
    status = col("status")
    action = (
        when(status == "only_store", "insert")
        .when(status == "differs", "update")
        .otherwise("delete")
    )
    return comparison.filter(status != "equal").select(
        key, "store.*", action.alias("action")
    )


def find_mismatched_ranges(
    store: DataFrame, mirror: DataFrame, key: str, range_size: int
) -> DataFrame:
    """Find the ranges of ``range_size`` keys where the tables differ, with each table's row count per range.

    Only a checksum per range is shuffled, so this costs little more than scanning both tables.
    """
    # xxhash64 skips nulls, so null flags are needed to detect a value that moved to an adjacent null column.
    row_hash = xxhash64(
        *store.columns, *[isnull(name) for name in store.columns]
    ).alias("digest")
    store_hashes, mirror_hashes = [
        df.select(
            floor_div(col(key), range_size).alias("range"),
            row_hash,
            lit(in_store).alias("in_store"),
        )
        for df, in_store in ((store, True), (mirror, False))
    ]
    range_start = col("range") * range_size
    return (
        store_hashes.unionByName(mirror_hashes)
        .groupBy("range")
        .agg(
            bit_xor("digest").alias("unmatched"),
            count_if("in_store").alias("store_rows"),
            count_if(~col("in_store")).alias("mirror_rows"),
        )
        .filter(col("unmatched") != 0)
        .select(
            range_start.alias(f"first_{key}"),
            (range_start + (range_size - 1)).alias(f"last_{key}"),
            "store_rows",
            "mirror_rows",
        )
    )


def first_null_column(columns: Sequence[str]) -> Column:
    """Return the name of the first null column in ``columns``, or null if there is none."""
    return coalesce(
        *[when(col(name).isNull(), name) for name in columns], lit(None).cast("string")
    )


def deduplicate_by_id(df: DataFrame, *order_by: str) -> DataFrame:
    """Keep the first row per ``id``, ordered by the integer columns ``order_by`` with nulls last."""
    inverted_sort_key = array(*[bitwise_not(name) for name in order_by])
    return latest_by(
        df.withColumn("_earliest", inverted_sort_key), ["id"], "_earliest"
    ).drop("_earliest")
