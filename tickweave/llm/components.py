"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of the node and its neighbours.

    With ``larger_only`` a node deals with its larger neighbours, else with its smaller
    ones. Only the minimum of a node is gathered, so a node may have any number of links.
    """
    both = edges.select("a", "b")
    if larger_only:
        both = both.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = both.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked node, given links (a, b); component is the least id.

    Every round halves the distance to the smallest node at least, so the number of
    rounds grows with the logarithm of the longest chain. Each round is checkpointed.
    """
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a != b").distinct().checkpoint())
    before = None
    while True:
        edges = _stars(_stars(edges, larger_only=True), larger_only=False).checkpoint()
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
