"""Assign rows to size-bounded buckets by the leading bits of a key, using extendible hashing.

Based on Fagin, Nievergelt, Pippenger and Strong, "Extendible Hashing". All rows start in one bucket.
An oversized bucket splits on the next bit of the key without affecting other buckets. The directory
has one slot per prefix of a given depth, pointing to the bucket that contains that prefix. Buckets
that are still oversized at that depth continue in an additional directory level, so a few deep
buckets do not repeatedly double the whole directory.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from tapeline.llm.staging import staged
from tapeline.operators.joins import union_all

_BITS_PER_LEVEL = 8

# Levels up to this depth have few enough slots to compute in a single task without further shuffles.
_SHALLOW_BITS = 16


def _total_aggs() -> dict[str, Column]:
    agg_funcs = {
        "bytes": F.sum,
        "rows": F.sum,
        "largest": F.max,
        "low": F.min,
        "high": F.max,
    }
    return {name: agg_func(name) for name, agg_func in agg_funcs.items()}


def _build_level(
    sizes_df: DataFrame, key_bits: int, depths: range, max_size: int, fill: bool
) -> DataFrame:
    """Map each ``slot`` (a prefix at the last of ``depths``) to its shallowest ``bucket`` that needs no split.

    A bucket's ``load`` and ``per_page`` capacity are measured in bytes if ``fill`` is set, otherwise in rows.
    """
    slots = sizes_df.groupBy(shiftright("low", key_bits - depths[-1]).alias("slot"))
    slots = slots.agg(*[agg.alias(name) for name, agg in _total_aggs().items()])
    bucket_window = Window.partitionBy("depth", "prefix")
    candidates_df = (
        (slots.coalesce(1) if depths[-1] <= _SHALLOW_BITS else slots)
        .withColumn("depth", explode(lit(list(depths))))
        .withColumn("prefix", expr(f"shiftright(slot, {depths[-1]} - depth)"))
        .withColumns(
            {name: agg.over(bucket_window) for name, agg in _total_aggs().items()}
        )
    )
    is_leaf = (col("bytes") <= max_size) | (col("low") == col("high"))
    load = col("bytes" if fill else "rows")
    page_capacity = (
        lit(max_size) if fill else greatest(expr(f"{max_size} div largest"), lit(1))
    )
    per_page = when(
        (col("bytes") > max_size) & (col("rows") > 1), page_capacity
    ).otherwise(load)
    bucket = struct(
        "depth", "prefix", "low", load.alias("load"), per_page.alias("per_page")
    )
    level_df = candidates_df.groupBy("slot").agg(
        F.min(when(is_leaf, bucket)).alias("bucket")
    )
    return staged(level_df.withColumn("level", lit(depths[-1])))


def _with_page_offset(slots_df: DataFrame, depth: int) -> DataFrame:
    """Add ``first_page``, the page offset of each slot's bucket. Deep directories use a parallel prefix sum."""
    # ``counted`` holds a bucket's page count in only one of its slots, to avoid double counting.
    page_count = col("pages")
    key_window = Window.orderBy("low")
    if depth <= _SHALLOW_BITS:
        return slots_df.withColumn(
            "first_page", F.sum("counted").over(key_window) - page_count
        )
    slots_df = staged(
        slots_df.repartitionByRange("low").withColumn("section", spark_partition_id())
    )
    partitions_df = slots_df.groupBy("section").agg(F.sum("counted").alias("pages"))
    partitions_df = partitions_df.select(
        "section",
        (F.sum(page_count).over(Window.orderBy("section")) - page_count).alias(
            "earlier"
        ),
    )
    cumulative_pages = col("earlier") + F.sum("counted").over(
        key_window.partitionBy("section")
    )
    return slots_df.join(partitions_df, "section").withColumn(
        "first_page", cumulative_pages - page_count
    )


def _build_directory(
    sizes_df: DataFrame, key_bits: int, max_size: int, fill: bool
) -> tuple[DataFrame, list[int]]:
    """Return the slots of all levels with their buckets, numbered in key order, and the depth of each level."""
    total_size = sizes_df.agg(F.sum("bytes")).first()[0] or 0
    depths = range(
        min(key_bits, math.ceil(math.log2(total_size / max_size + 1)) + 2) + 1
    )
    levels = {}
    while True:
        level_df = levels[depths[-1]] = _build_level(
            sizes_df, key_bits, depths, max_size, fill
        )
        if (oversized_df := level_df.filter("bucket IS NULL")).isEmpty():
            break
        sizes_df = sizes_df.join(
            oversized_df,
            shiftright("low", key_bits - depths[-1]) == oversized_df["slot"],
            "left_semi",
        )
        depths = range(depths.stop, min(key_bits + 1, depths.stop + _BITS_PER_LEVEL))

    slots_df = (
        union_all(list(levels.values()))
        .filter("bucket IS NOT NULL")
        .select("level", "slot", "bucket.*")
    )
    page_count = ceil(col("load") / col("per_page"))
    counted_pages = when(
        expr(f"shiftright(low, {key_bits} - level) = slot"), page_count
    ).otherwise(0)
    slots_df = slots_df.withColumns({"pages": page_count, "counted": counted_pages})
    return staged(_with_page_offset(slots_df, max(levels))), list(levels)


def _with_bucket_offset(df: DataFrame) -> DataFrame:
    """Add ``place``, each row's cumulative ``load`` offset in its bucket, without moving the bucket to one task."""
    df = staged(
        df.withColumns(
            {"lane": spark_partition_id(), "arrival": monotonically_increasing_id()}
        )
    )
    group_cols = [col("bucket.first_page").alias("first_page"), col("lane")]
    totals_df = df.groupBy(*group_cols).agg(F.sum("load").alias("in_lane"))
    totals_df = totals_df.withColumn(
        "through",
        F.sum("in_lane").over(Window.partitionBy("first_page").orderBy("lane")),
    )
    df = df.select("*", group_cols[0]).join(totals_df, ["first_page", "lane"])
    running_window = (
        Window.partitionBy("first_page", "lane")
        .orderBy("arrival")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn("place", col("through") - F.sum("load").over(running_window))


def assign_buckets(
    df: DataFrame,
    key: Column,
    key_bits: int,
    size: Column,
    max_size: int,
    fill: bool = False,
) -> DataFrame:
    """Return each input row as a ``row`` struct with its bucket's ``depth`` and ``prefix`` and its page ``number``.

    ``key`` is an integer of ``key_bits`` bits (at most 63), excluding the sign. Each bucket is one page,
    unless it is oversized and all its rows share a key, in which case it overflows into more pages. The
    total ``size`` of a page is therefore at most ``max_size``, unless the page has a single row. Pages
    are numbered consecutively from 0 in key order.

    This bound treats every row of an overflowing bucket as the size of its largest, which suits uniformly
    sized rows. With ``fill``, such a bucket is instead split by the running total of its sizes, which must
    be positive. Its pages then hold about ``max_size`` regardless of size skew, but may exceed it by one
    row, and a page number is skipped if no row starts in that page.
    """
    if max_size < 1:
        raise ValueError("the limit must be positive")
    df = df.select(
        struct("*").alias("row"), key.alias("key"), size.cast("bigint").alias("size")
    )
    sizes_df = staged(df.select("key", "size"))
    sizes_df = sizes_df.selectExpr(
        "size AS bytes", "1L AS rows", "size AS largest", "key AS low", "key AS high"
    )
    directory_df, levels = _build_directory(sizes_df, key_bits, max_size, fill)

    bucket = struct("depth", "prefix", "first_page", "load", "per_page")
    for level in levels:
        slots_df = directory_df.filter(col("level") == level).select(
            "slot", bucket.alias(f"bucket{level}")
        )
        df = df.withColumn("slot", shiftright("key", key_bits - level)).join(
            slots_df, "slot", "left"
        )
    load = (col("size") if fill else lit(1)).alias("load")
    df = df.select(
        "row", load, coalesce(*[f"bucket{level}" for level in levels]).alias("bucket")
    )

    def with_page_number(subset_df: DataFrame, page_expr: str) -> DataFrame:
        return subset_df.selectExpr(
            "row",
            "bucket.depth",
            "bucket.prefix",
            f"bucket.first_page + {page_expr} AS number",
        )

    if directory_df.filter("load > per_page").isEmpty():
        return with_page_number(df, "0")
    is_overflow = expr("bucket.load > bucket.per_page")
    overflow_df = with_page_number(
        _with_bucket_offset(df.filter(is_overflow)), "place div bucket.per_page"
    )
    return with_page_number(df.filter(~is_overflow), "0").union(overflow_df)
