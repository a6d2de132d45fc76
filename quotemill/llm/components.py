"""Distributed connected components for graphs of any size.

Uses the alternating algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never increases, and the number of iterations is logarithmic in the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from quotemill.operators.joins import salted_join
from quotemill.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to ``root``, the smallest node in its connected component.

    Each edge must point from a ``node`` to a smaller ``parent``. Root nodes have no row of their own in the result.
    """
    edges = stage(edges)
    while True:
        updated_edges = stage(_link_to_min_parent(_shortcut_to_grandparents(edges)))
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges.withColumnRenamed("parent", "root")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _shortcut_to_grandparents(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent. The join is salted because large star centres are hot keys."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return salted_join(edges, grandparents, ["parent"], "node", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent", "lowest IS NOT NULL AS moved"
    )


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that minimum."""
    relinked = edges.join(_min_parents(edges), "node").selectExpr(
        "if(parent = lowest, node, parent) AS node",
        "lowest AS parent",
        "moved OR parent > lowest AS moved",
    )
    return relinked.groupBy("node", "parent").agg(bool_or("moved").alias("moved"))
