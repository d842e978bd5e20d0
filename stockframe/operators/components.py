"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of edges never grows, and the number of iterations is polylogarithmic even for one long chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockframe.operators.relational import lookup
from stockframe.storage import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the minimum node of its ``component``.

    ``edges`` must have two columns of the same orderable type.
    """
    pairs = edges.toDF("a", "b").where("a != b")
    current = stage(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low"),
        moved=F.count("*"),
    )
    while current.totals["moved"]:
        previous = current
        current = stage(
            _small_star(_large_star(current.rows)), moved=F.count_if("moved")
        )
        previous.release()
    leaves = current.rows.selectExpr("high AS node", "low AS component")
    roots = current.rows.selectExpr("low AS node", "low AS component").distinct()
    return leaves.unionByName(roots)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has smaller neighbours."""
    return edges.groupBy("high").agg(F.expr("min(low) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        lookup(edges, _find_min_neighbours(edges), "high", "inner")
        .selectExpr(
            "if(low = least, high, low) AS node",
            "least",
            "moved OR low != least AS moved",
        )
        .groupBy(F.expr("node AS high"), F.expr("least AS low"))
        .agg(F.expr("any(moved) AS moved"))
    )
