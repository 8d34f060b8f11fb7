"""Correcting p-values for the number of tests made at once.

The step-up procedure of Benjamini and Hochberg needs every p-value's place
in the order of all and the smallest of what follows it. Both are worked out
range by range: ranges of p-values are ordered side by side, and only one row
for each range says how many values lie before it and how low later ones go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstat.operators.ranking import in_ranges


def false_discovery_rates(tests: DataFrame, p: str = "p", out: str = "q_value") -> DataFrame:
    """Add the smallest false discovery rate at which each test counts as a discovery.

    That is the least ``n * p' / k`` over all p-values p' from ``p`` on, with k
    tests at p' or below and n tests in all. Equal p-values get equal results;
    tests without a p-value get none and do not count. ``tests`` is read twice,
    so pass a saved copy.
    """
    values = in_ranges(tests.where(F.col(p).isNotNull()).groupBy(F.col(p).alias("_p")).agg(F.count(F.lit(1)).alias("_ties")),
                       [F.col("_p")])
    by_range = Window.orderBy("_range")
    sizes = values.groupBy("_range").agg(F.sum("_ties").alias("_tests"))
    starts = sizes.select("_range", (F.sum("_tests").over(by_range) - F.col("_tests")).alias("_before"))
    n = sizes.agg(F.sum("_tests")).scalar()

    inside = Window.partitionBy("_range").orderBy("_p")
    rates = (values.join(F.broadcast(starts), "_range")
             .withColumn("_rate", n * F.col("_p") / (F.col("_before") + F.sum("_ties").over(inside))))
    later = (rates.groupBy("_range").agg(F.min("_rate").alias("_least"))
             .select("_range", F.min("_least").over(Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)).alias("_later")))
    # Read backwards, as a frame that reaches to the end would be gone through anew for every row.
    following = F.min("_rate").over(Window.partitionBy("_range").orderBy(F.desc("_p")))
    corrected = rates.join(F.broadcast(later), "_range").select("_p", F.least(following, "_later").alias(out))
    return tests.join(corrected, F.col(p) == F.col("_p"), "left").drop("_p")
