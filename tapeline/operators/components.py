"""Connected components by star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tapeline.operators.joins import join_summary
from tapeline.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes get no row of their own. The iteration count is logarithmic in the longest path length,
    the edge count never increases, and each iteration is materialized to the shared directory.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    ).filter("node != root")
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _has_converged(edges):
            return edges


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the smallest node in that endpoint's neighbourhood."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    return join_summary(edges, min_roots, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_summary(edges, _get_min_roots(edges), ["node"])
    return joined.select(new_node.alias("node"), col("lowest").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    return (
        endpoints.groupBy("end")
        .agg(((F.max("has_root") > 0) & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
