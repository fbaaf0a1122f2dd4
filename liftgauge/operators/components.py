"""Connected components by iterative minimum-label propagation.

Each node's parent is its smallest neighbour. An iteration links the node to its grandparent and
rewires its other edges to the parents of both endpoints, until every component is a star rooted at
its smallest node. Path lengths halve on each iteration (Liu and Tarjan, "Simple concurrent labeling
algorithms for connected components", 2019). Neighbours are aggregated rather than collected into
adjacency lists, so high-degree nodes do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from liftgauge.operators.joins import join_counted
from liftgauge.runtime import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID in that component.

    ``edges`` has two bigint columns, ``a`` and ``b``. Isolated nodes are not returned.
    """
    graph = _canonicalize_edges(edges, col("a"), col("b"))
    while True:
        unconverged = checkpoint(_unconverged_parents(graph))
        count = unconverged.count()
        if not count:
            roots = graph.select("low", "low").distinct()
            return graph.union(roots).toDF("node", "component")
        joined = graph
        for endpoint, opposite in (("high", "low"), ("low", "high")):
            parents = unconverged.toDF(endpoint, f"{endpoint}_parent")
            joined = join_counted(
                joined,
                parents,
                count,
                [endpoint],
                spread_by=opposite,
                how="left",
                counted_on=graph,
            )
        high = when(col("low") != col("high_parent"), col("high_parent"))
        graph = _canonicalize_edges(
            joined, coalesce(high, "high"), coalesce("low_parent", "low")
        )


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from ``high`` to ``low``, dropping self-loops and duplicates."""
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return checkpoint(edges.filter(src != dst).select(*endpoints).distinct())


def _unconverged_parents(edges: DataFrame) -> DataFrame:
    """Return each non-root node that is not yet a leaf, with its parent."""
    endpoints = edges.union(edges.select("low", lit(None))).toDF("node", "lower")
    return (
        endpoints.groupBy("node")
        .agg(F.min("lower").alias("parent"), F.count("*").alias("degree"))
        .filter(col("parent").isNotNull() & (col("degree") > 1))
        .drop("degree")
    )
