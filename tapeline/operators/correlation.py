"""Exact pairwise Pearson correlations between the returns of all symbols.

Each pair is compared over its own overlapping timestamps, so indexing or hashing cannot prune pairs.
To avoid materializing a row per pair, symbols are hashed into groups and each pair of groups forms a
tile. A task computes its tile by matrix multiplication and emits only the strongly correlated pairs.
"""

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    zeroifnull,
)

from tapeline.operators.components import connected_components
from tapeline.operators.correlation_tiles import (
    TileEdges,
    linked_pairs,
    local_groups,
    iter_tile_edges,
)
from tapeline.operators.joins import join_summary, union_all
from tapeline.shipping import ship_package
from tapeline.workspace import materialize

MIN_OVERLAPPING_RETURNS = 24
STRONG_CORRELATION = 0.7

# A task keeps a tile's running sums and one time block in memory: about 100 MB at this group size.
_SYMBOLS_PER_GROUP = 1024
_MIN_GROUPS = 4


def _map_tiles(
    returns: DataFrame,
    min_overlap: int,
    threshold: float,
    tile_func: Callable[[TileEdges], pd.DataFrame],
    schema: str,
) -> DataFrame:
    ship_package(returns.sparkSession)
    series = materialize(
        returns.groupBy("symbol", "block")
        .agg(collect_list(struct("open_time", "log_return")).alias("points"))
        .selectExpr(
            "symbol",
            "block",
            "points.open_time AS times",
            "points.log_return AS returns",
        )
    )
    num_groups = math.ceil(
        max(
            _MIN_GROUPS,
            series.agg(approx_count_distinct("symbol")).first()[0] / _SYMBOLS_PER_GROUP,
        )
    )
    return (
        series.withColumn("group", pmod(F.hash("symbol"), lit(num_groups)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_groups - 1))))
        .withColumns(
            {"left": least("group", "partner"), "right": greatest("group", "partner")}
        )
        .drop("partner")
        .repartition("left", "right")
        .sortWithinPartitions("left", "right", "block")
        .mapInPandas(
            lambda batches: map(
                tile_func, iter_tile_edges(batches, min_overlap, threshold)
            ),
            schema,
        )
    )


def find_correlated_pairs(
    returns: DataFrame,
    min_overlap: int = MIN_OVERLAPPING_RETURNS,
    threshold: float = STRONG_CORRELATION,
) -> DataFrame:
    """Find symbol pairs with at least ``min_overlap`` overlapping returns and a correlation of at least ``threshold``."""
    schema = "a string, b string, shared_returns bigint, correlation double"
    pairs = _map_tiles(returns, min_overlap, threshold, linked_pairs, schema)
    return pairs.select(
        least("a", "b").alias("symbol_a"),
        greatest("a", "b").alias("symbol_b"),
        "shared_returns",
        "correlation",
    )


def find_correlated_groups(
    symbols: DataFrame,
    returns: DataFrame,
    min_overlap: int = MIN_OVERLAPPING_RETURNS,
    threshold: float = STRONG_CORRELATION,
) -> DataFrame:
    """Return each symbol's connected component and degree (``links``) in the graph of correlated pairs.

    Tiles emit one row per connected symbol instead of one per edge, so a large, densely correlated
    group costs no more than a sparse one.
    """
    schema = "symbol string, leader string, links bigint"
    tile_components = materialize(
        _map_tiles(returns, min_overlap, threshold, local_groups, schema)
    )
    roots = connected_components(tile_components.select("symbol", "leader")).toDF(
        "symbol", "root"
    )
    members = (
        union_all(
            [symbols.select("symbol"), tile_components.select("symbol", "links"), roots]
        )
        .groupBy("symbol")
        .agg(
            coalesce(F.min("root"), "symbol").alias("group_symbol"),
            zeroifnull(F.sum("links")).alias("links"),
        )
    )
    group_sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    return join_summary(members, group_sizes, ["group_symbol"]).select(
        "symbol", "group_symbol", "group_size", "links"
    )
