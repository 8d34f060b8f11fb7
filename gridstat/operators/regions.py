"""Contiguous regions of cells: connected components on the grid.

Cells are linked when both indexes differ by at most one. Every cell starts
with the smallest key among itself and its neighbours, and labels are followed
to their end by pointer jumping. Cells with one label then count as one, and
the links left between different labels merge them in the same way. Links
dwindle from round to round, so a wide region takes few rounds and little more
than the first one's shuffles. Each round's links and labels are checkpointed
to the shared folder (labels every round by default) so the lineage stays short
and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.functions.cells import cell_key, key_lat, key_lon
from gridstat.plans.workspace import ensure_checkpoint_dir

NEIGHBOUR_OFFSETS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (dy, dx) != (0, 0)]


def _edges(keys: DataFrame) -> DataFrame:
    """Links (src, dst) between cells of ``keys`` (columns cell_lat, cell_lon, key)."""
    offs = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in NEIGHBOUR_OFFSETS])
    cand = keys.select(F.col("key").alias("src"), "cell_lat", "cell_lon", F.inline(offs)).select(
        "src", cell_key(F.col("cell_lat") + F.col("dy"), F.col("cell_lon") + F.col("dx")).alias("dst"))
    return cand.join(keys.select(F.col("key").alias("dst")), "dst", "left_semi")


def _lookup(labels: DataFrame, node: str, label: str) -> DataFrame:
    """``labels`` under other names, to be joined by node.

    Grouping tells Spark that nodes are unique. Else it expects each join to multiply the
    rows, and over many rounds these estimates grow too long to reckon with.
    """
    return labels.groupBy("v").agg(F.min("label").alias("label")).select(F.col("v").alias(node), F.col("label").alias(label))


def _follow(labels: DataFrame) -> DataFrame:
    """``v, label`` with each label replaced by its own label until nothing changes; labels without one stay."""
    labels, before = labels.checkpoint(), None
    while True:
        total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
        labels = labels.join(_lookup(labels, "label", "onward"), "label", "left").select("v", F.least("label", "onward").alias("label")).checkpoint()


def smallest_labels(labels: DataFrame, edges: DataFrame, max_rounds: int | None = None,
                    checkpoint_every: int = 1) -> DataFrame:
    """``v, label`` with the smallest label that each node can reach over ``edges``.

    ``labels`` gives every node ``v`` a first label, itself a node, and ``edges``
    lists each link in both directions (``src``, ``dst``); all three are BIGINT.
    """
    merged = labels = _follow(labels)
    links = edges.where("src < dst")
    rnd = 0
    while True:
        rnd += 1
        for end in ("src", "dst"):
            links = links.join(_lookup(merged, end, "to"), end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        links = (links.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
                 .distinct().checkpoint())
        if links.isEmpty():
            return labels
        if rnd == max_rounds:
            raise RuntimeError(f"regions did not settle within {max_rounds} rounds")
        # Labels with a smaller one next to them give way to it; the others stay.
        merged = _follow(links.groupBy(F.col("dst").alias("v")).agg(F.min("src").alias("label")))
        labels = labels.join(_lookup(merged, "label", "to"), "label", "left").select("v", F.coalesce("to", "label").alias("label"))
        if rnd % checkpoint_every == 0:
            labels = labels.checkpoint()


def connected_components(cells: DataFrame, max_rounds: int | None = None,
                         checkpoint_every: int = 1) -> DataFrame:
    """``cell_lat, cell_lon, region_lat, region_lon`` for every cell of ``cells``.

    A region is named by its smallest (cell_lat, cell_lon). Rounds run until
    no link is left between different labels, which always happens: every round
    merges some. ``max_rounds`` turns a run that needs more rounds into an error
    rather than a partial labelling.
    """
    spark = cells.sparkSession
    ensure_checkpoint_dir(spark)
    # The keys are used three times (edges, first labels, the final join);
    # checkpointing them runs the input's pipeline once.
    keys = cells.select("cell_lat", "cell_lon", cell_key().alias("key")).distinct().checkpoint()
    edges = _edges(keys).checkpoint()
    labels = (keys.select(F.col("key").alias("v"), F.col("key").alias("label"))
              .unionByName(edges.select(F.col("src").alias("v"), F.col("dst").alias("label")))
              .groupBy("v").agg(F.min("label").alias("label")))
    labels = smallest_labels(labels, edges, max_rounds, checkpoint_every)
    return (labels.join(keys.withColumnRenamed("key", "v"), "v")
            .select("cell_lat", "cell_lon", key_lat("label").alias("region_lat"),
                    key_lon("label").alias("region_lon")))
