"""Do busy cells lie next to busy cells, and over which distance most clearly?

Moran's I is the correlation of the cells' counts with those of their
neighbours. All radii come from one pass: every cell sends its count to the
square rings around it, and the rings add up to neighbourhoods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstat.operators.ranking import SCORE_DECIMALS
from gridstat.plans.workspace import ensure_checkpoint_dir

LEAST_VARIANCE = 1e-12


def morans_i_by_radius(cells: DataFrame, largest: int = 10) -> DataFrame:
    """One row per ``radius`` from 1 to ``largest``: ``pairs``, ``morans_i``, ``z_score`` and ``is_best``.

    A cell's neighbours are the other cells within the radius in both indexes.
    The score compares I with what counts dealt out at random would give; both
    are NULL where no cell has a neighbour or all counts are equal.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    cells = cells.select("cell_lat", "cell_lon", "count").checkpoint()
    about = cells.agg(F.count(F.lit(1)).alias("n"), F.avg("count").alias("mean"),
                      (F.var_pop("count") * F.count(F.lit(1))).alias("spread")).first()
    offsets = F.expr(f"""flatten(transform(sequence(-{largest}, {largest}), y -> transform(sequence(-{largest}, {largest}),
        x -> struct(y, x, greatest(abs(y), abs(x)) AS ring))))""")
    sent = cells.select("cell_lat", "cell_lon", "count", F.inline(offsets)).select(
        (F.col("cell_lat") + F.col("y")).alias("cell_lat"), (F.col("cell_lon") + F.col("x")).alias("cell_lon"), "ring", "count")
    own = F.max(F.when(F.col("ring") == 0, F.col("count"))).alias("own")
    rings = [f(F.when(F.col("ring").between(1, r), F.col("count"))) for r in range(1, largest + 1) for f in (F.count, F.sum)]
    around = F.array(*[F.struct(F.lit(i + 1).alias("radius"), near.alias("near"), F.coalesce(total, F.lit(0)).alias("total"))
                       for i, (near, total) in enumerate(zip(rings[::2], rings[1::2]))])
    hoods = (sent.groupBy("cell_lat", "cell_lon").agg(own, around.alias("around")).where("own IS NOT NULL")
             .select("own", F.inline("around")))

    n, mean = float(about["n"]), about["mean"] or 0.0
    near = F.col("near").cast("double")
    sums = hoods.groupBy("radius").agg(
        F.sum("near").alias("pairs"), F.sum(near * near).alias("squares"),
        F.sum((F.col("own") - mean) * (F.col("total") - mean * near)).alias("products"))
    radii = cells.sparkSession.range(1, largest + 1).select(F.col("id").cast("int").alias("radius"))
    p = F.col("pairs").cast("double")
    morans_i = F.when((p > 0) & (F.lit(about["spread"]) > 0), n * F.col("products") / (p * F.lit(about["spread"])))
    expected = -1 / (n - 1) if n > 1 else 0.0
    variance = F.try_divide(2 * n * n * p - 4 * n * F.col("squares") + 3 * p * p, (n * n - 1) * p * p) - expected ** 2
    scored = (radii.join(sums, "radius", "left").withColumn("morans_i", morans_i)
              .withColumn("z_score", F.when(variance > LEAST_VARIANCE, (F.col("morans_i") - expected) / F.sqrt(variance))))
    place = F.row_number().over(Window.orderBy(F.round("z_score", SCORE_DECIMALS).desc_nulls_last(), "radius"))
    return scored.select("radius", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "morans_i", "z_score",
                         ((place == 1) & F.col("z_score").isNotNull()).alias("is_best"))
