"""How long cabs wait between setting down a passenger and taking up the next.

The next pickup is found within the hour first. Where there is none, it is the
first one of the cab's next hour with a pickup, and a cab has few hours. So an
id that a whole fleet shares is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstat.functions.cells import is_valid_position
from gridstat.functions.stats import wall_clock_micros
from gridstat.operators.grid import DEFAULT_MIN_COUNT, assign_cells

TRIP = ("trip_id", "medallion", "pickup_ts", "dropoff_ts", "end_lat", "end_lon")
HOUR = 3_600_000_000
MINUTE = 60_000_000


def _events(trips: DataFrame) -> DataFrame:
    """The pickup and, if usable, the dropoff of each row as rows of their own; only dropoffs have a position."""
    timed = trips.select("medallion", "end_lat", "end_lon", wall_clock_micros("pickup_ts").alias("up"), wall_clock_micros("dropoff_ts").alias("down"))
    usable = F.coalesce(is_valid_position("end_lat", "end_lon") & (F.col("down") > F.col("up")), F.lit(False))
    times = F.array(F.struct(F.col("up").alias("at"), F.lit(True).alias("is_pickup")),
                    F.struct(F.col("down").alias("at"), F.lit(False).alias("is_pickup")))
    return (timed.select("medallion", "end_lat", "end_lon", usable.alias("usable"), F.inline(times))
            .where("at IS NOT NULL AND (is_pickup OR usable)")
            .select("medallion", "at", "is_pickup", F.floor(F.col("at") / HOUR).alias("hour"),
                    *[F.when(~F.col("is_pickup"), F.col(c)).alias(c) for c in ("end_lat", "end_lon")]))


def next_pickups(trips: DataFrame) -> DataFrame:
    """Every usable dropoff with ``wait``: microseconds to the same cab's next pickup, NULL if there is none.

    Each trip counts once, however often its row repeats. A dropoff is usable
    when it has a position and is later than the trip's pickup.
    """
    events = _events(trips.select(*TRIP).distinct())
    pickup = F.when(F.col("is_pickup"), F.col("at"))
    # Read backwards, so that the least pickup time so far is the next one; a range frame also takes in pickups at
    # the very moment of the dropoff.
    from_now = Window.partitionBy("medallion", "hour").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per hour: those with dropoffs only look for the next one with pickups. Repeated trips
    # change nothing here, so they needn't be found first.
    listed = _events(trips).groupBy("medallion", "hour").agg(F.min(pickup).alias("first"))
    later = Window.partitionBy("medallion").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    following = listed.select("medallion", "hour", F.min("first").over(later).alias("later"))
    found = events.withColumn("next", F.min(pickup).over(from_now)).where("NOT is_pickup")
    return found.join(following, ["medallion", "hour"], "left").select(
        "end_lat", "end_lon", (F.coalesce("next", "later") - F.col("at")).alias("wait"))


def median_waits(waits: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Per cell with ``min_count`` dropoffs or more: ``dropoffs``, ``waits`` and the exact ``median_wait`` in minutes.

    Equal waits are counted first, so a busy cell is sorted by its different waits only.
    """
    cell = ["cell_lat", "cell_lon"]
    counted = assign_cells(waits, "end_lat", "end_lon").groupBy(*cell, "wait").agg(F.count(F.lit(1)).alias("times"))
    waited = F.when(F.col("wait").isNotNull(), F.col("times"))
    ranked = counted.select(*cell, "wait", "times", waited.alias("waited"),
                            F.sum(waited).over(Window.partitionBy(*cell).orderBy(F.col("wait").asc_nulls_last())).alias("up_to"),
                            F.sum(waited).over(Window.partitionBy(*cell)).alias("waits"))

    def at(place: F.Column) -> F.Column:
        return F.min(F.when(F.col("up_to") >= place, F.col("wait")))

    middle = (at(F.floor((F.col("waits") + 1) / 2)) + at(F.floor((F.col("waits") + 2) / 2))) / (2.0 * MINUTE)
    return (ranked.groupBy(*cell).agg(F.sum("times").alias("dropoffs"), F.coalesce(F.max("waits"), F.lit(0)).alias("waits"),
                                      middle.alias("median_wait")).where(F.col("dropoffs") >= min_count))
