"""Waits for the next pickup: repeated trips, missing values, and how often trips are compared."""

from __future__ import annotations

from datetime import datetime

from gridstat.operators.waits import next_pickups

TRIPS = "trip_id long, medallion string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, end_lat double, end_lon double"


def _at(hour, minute):
    return datetime(2009, 1, 5, hour, minute)


def test_waits_of_repeated_and_incomplete_trips(spark):
    first = (1, "a", _at(8, 0), _at(8, 10), 40.1, -73.1)
    rows = [first, first, (2, "a", _at(8, 30), _at(8, 40), 40.2, -73.2), (3, "a", _at(11, 0), None, 40.3, -73.3),
            (4, "a", _at(11, 5), _at(11, 9), None, -73.4), (5, "b", _at(8, 0), _at(8, 0), 40.5, -73.5),
            (6, "b", _at(7, 0), _at(8, 0), 40.6, -73.6), (7, None, _at(9, 0), _at(9, 5), 40.7, -73.7)]
    got = {r["end_lat"]: r["wait"] for r in next_pickups(spark.createDataFrame(rows, TRIPS)).collect()}
    assert got == {40.1: 20 * 60_000_000, 40.2: 140 * 60_000_000, 40.6: 0, 40.7: None}
    assert next_pickups(spark.createDataFrame(rows, TRIPS)).count() == 4


def test_repeated_trips_are_looked_for_once(spark):
    plan = next_pickups(spark.createDataFrame([], TRIPS).union(spark.range(9).selectExpr(
        "id", "'a'", "timestamp_ntz '2009-01-05 08:00:00'", "timestamp_ntz '2009-01-05 08:10:00'", "40.0D", "-73.0D")))
    lines = plan._jdf.queryExecution().executedPlan().toString().splitlines()
    assert sum("Exchange hashpartitioning(" in line and "trip_id" in line for line in lines) == 1
