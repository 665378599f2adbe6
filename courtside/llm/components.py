"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for each node of the links (a, b): the smallest node that it reaches.

    Alternates two steps until nothing changes. The first links every node's larger neighbours to its
    smallest one, the second links its smaller neighbours to the smallest one; the graph ends as one star
    around the smallest node of each component. Rounds grow with the logarithm of the longest path.
    Each step keeps at most one row for each link. Steps are checkpointed, so a lost executor costs one step.
    """
    now = _kept(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    state = None
    while (new_state := _state(now)) != state:
        state = new_state
        both = now.unionByName(now.selectExpr("b AS a", "a AS b"))
        lowest = both.groupBy("a").agg(F.min("b").alias("least_b")).selectExpr("a", "least(a, least_b) AS low")
        larger = both.where("b > a").join(lowest, "a").selectExpr("b AS a", "low AS b")
        now = _kept(larger.distinct())
        lowest = now.groupBy("a").agg(F.min("b").alias("low"))
        smaller = now.join(lowest, "a").selectExpr("explode(array(a, b)) AS a", "low AS b").where("a <> b")
        now = _kept(smaller.distinct())
    stars = now.selectExpr("a AS node", "b AS component")
    return stars.unionByName(now.selectExpr("b AS node", "b AS component").distinct())


def _kept(links: DataFrame) -> DataFrame:
    return links.checkpoint()


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum over their hashes, which tell whether a step changed them."""
    return tuple(links.agg(F.count("*"), F.sum(F.expr("xxhash64(a, b) % 1000000007"))).first())
