"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected components in MapReduce and beyond" (2014). The
edge count never grows. Each step joins a per-node minimum back to the edges: the minimum is
partially aggregated before its shuffle, and AQE splits the skewed join for high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillwatch.llm.frames import left_join_null_safe, store


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    joined = left_join_null_safe(edges, {"node": col("parent")}, _min_parents(edges))
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    joined = left_join_null_safe(edges, {"node": col("node")}, _min_parents(edges))
    return joined.selectExpr(
        "if(parent = lowest, node, parent) as node", "lowest as parent"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a parent has no other neighbour."""
    adjacency = edges.selectExpr(
        "stack(2, node, parent, parent, node) as (node, other)"
    )
    bounds = adjacency.groupBy("node").agg(
        F.min("other").alias("low"), F.max("other").alias("high")
    )
    return bounds.filter("low < node and low < high").count() == 0


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    The smallest node of each component is omitted from the result. ``node_pairs`` has two node
    columns. Edge direction, duplicates, self-loops and edges with a null endpoint are ignored. Each
    iteration is materialized, so losing an executor recomputes at most one iteration.
    """
    edges = node_pairs.toDF("a", "b").filter("a != b")
    edges = edges.selectExpr("greatest(a, b) as node", "least(a, b) as parent")
    while not _has_converged(edges := store(edges.distinct())):
        edges = _small_star(_large_star(edges))
    return edges.withColumnRenamed("parent", "component")
