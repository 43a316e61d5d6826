"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of the longest path, and no step adds edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from leadledger.operators.joins import skew_join
from leadledger.sources.scratch import materialize


def find_connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` in the edge list to ``root``, its component's minimum node."""
    edges = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), edges), "edges")
    return edges.withColumnRenamed("parent", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(has_parent) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, grandparents, ["parent"], spread_by=["node"])
    return joined.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame, key_source: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and reconnect its other parents to that minimum."""
    joined = skew_join(
        edges, _min_parents(edges), ["node"], ["parent"], "inner", key_source
    )
    new_edges = joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
    return new_edges.distinct()
