"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkshed import tables


def _to_smallest(edges: DataFrame, with_self: bool) -> DataFrame:
    """Re-hang the neighbours ``v`` of each node ``u`` on the smallest node around ``u``."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    joined = edges.join(least, "u")
    if with_self:
        moved = joined.select(F.col("v").alias("a"), "low").union(least.select("u", "low"))
    else:
        moved = joined.where("v > u").select(F.col("v").alias("a"), "low")
    return moved.where("a <> low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label nodes: (id, component) for each node that is not the smallest of its component.

    ``edges`` has long columns ``a`` and ``b``. Each round hangs larger neighbours, then smaller
    ones, on the smallest node around; rounds end when the edges are stars around the smallest
    nodes, after about as many rounds as the logarithm of the longest chain.
    """
    stars = tables.cut_lineage(edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) low").distinct(), spread_out=False)
    before = None
    while True:
        size = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "low").cast("decimal(38,0)"))).first()
        if size == before:
            return stars.select(F.col("a").alias("id"), F.col("low").alias("component"))
        before = size
        both = stars.selectExpr("a u", "low v").union(stars.selectExpr("low u", "a v"))
        down = _to_smallest(both, with_self=False).selectExpr("a u", "low v")
        stars = tables.cut_lineage(_to_smallest(down, with_self=True), spread_out=False)
