"""Connected components of a large graph, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.plans.workspace import ensure_checkpoint_dir


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest of them: the larger ones, or the smaller ones and the node."""
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if large:
        ends = ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    tied = ends.join(least, "a")
    if large:
        tied = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return tied.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the edges (``a``, ``b``); a component is named by its smallest node.

    The rounds end by themselves when every node is tied to its component's
    smallest one. An edge from a node to itself adds no node.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges, before = edges.where("a <> b").distinct().checkpoint(), None
    while True:
        edges = _stars(_stars(edges, large=True), large=False).checkpoint()
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    return edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).unionByName(
        edges.select(F.least("a", "b").alias("node"), F.least("a", "b").alias("component"))).distinct()
