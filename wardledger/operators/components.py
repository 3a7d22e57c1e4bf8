"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge list
never grows, and the number of iterations depends on the logarithm of the path length.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from wardledger.operators.skew import lookup_join
from wardledger.sources.scratch import materialize, temporary_folder


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    Each iteration is materialized to shared storage, so losing an executor recomputes at most part of one.
    """
    steps = cycle([_large_star, _small_star])
    with temporary_folder(pairs.sparkSession, "components") as scratch_dir:
        edges = materialize(_build_edges(pairs, src_col, dst_col), "edges", scratch_dir)
        while not _is_star_forest(edges):
            step = next(steps)
            edges = materialize(step(edges), "edges", scratch_dir)
        return materialize(edges.withColumnRenamed("smaller", "root"), "components")


def _build_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct edges directed from ``node`` to a ``smaller`` node, without self-loops."""
    edge_cols = [
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("smaller"),
    ]
    return pairs.filter(col(src_col) != col(dst_col)).select(edge_cols).distinct()


def _with_min_neighbour(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of ``node`` and its neighbours, avoiding skew on high-degree nodes."""
    min_neighbours = edges.groupBy("node").agg(F.min("smaller").alias("least"))
    return lookup_join(df, min_neighbours, ["node"]).withColumn(
        "least", coalesce("least", "node")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.select(
        col("smaller").alias("node"), col("node").alias("larger")
    )
    return _build_edges(_with_min_neighbour(reversed_edges, edges), "larger", "least")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_src = when(col("smaller") == col("least"), col("node")).otherwise(
        col("smaller")
    )
    return _build_edges(
        _with_min_neighbour(edges, edges).withColumn("moved", new_src), "moved", "least"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node either points to exactly one root or is a root with no outgoing edges."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("smaller", lit(False))
    )
    node_status = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
