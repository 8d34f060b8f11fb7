"""Zone matching, counting and scoring on small hand-made inputs."""

from __future__ import annotations

import random

import pytest

from gridstat.operators.quality import zone_problems
from gridstat.operators.zones import join_zones, unmatched, zone_overlaps
from gridstat.plans import outputs
from gridstat.plans.hot_zones import hot_zones, zone_counts_with_empty
from gridstat.sources.zones import ZONES_SCHEMA

ZONES_DDL = ("zone_id bigint, zone_name string, min_lat double, max_lat double, min_lon double, "
             "max_lon double, area int")
POINTS_DDL = "trip_id bigint, start_lat double, start_lon double"


@pytest.fixture()
def four_zones(spark):
    rows = [(1, "one", 0.0, 2.0, 0.0, 2.0, 4), (2, "two", 2.0, 4.0, 0.0, 2.0, 1),
            (3, "three", 0.0, 1.0, 5.0, 6.0, 1), (4, "four", 10.0, 11.0, 10.0, 11.0, 1)]
    return spark.createDataFrame(rows, ZONES_DDL)


@pytest.fixture()
def ten_points(spark):
    pts = [(0, 0), (1, 1), (1, 1), (2, 1), (3, 1), (0, 5), (0.5, 5.5), (1, 6), (9, 9), (None, 1)]
    rows = [(i, None if a is None else float(a), float(b)) for i, (a, b) in enumerate(pts)]
    return spark.createDataFrame(rows, POINTS_DDL)


def test_four_zones(four_zones, ten_points):
    got = {r["zone_id"]: r for r in hot_zones(ten_points, four_zones).collect()}
    assert set(got) == {1, 2, 3}
    assert [got[z]["count"] for z in (1, 2, 3)] == [4, 2, 3]
    assert [got[z]["density"] for z in (1, 2, 3)] == [1.0, 2.0, 3.0]
    assert got[1]["z_score"] == pytest.approx(-1.224745, abs=1e-6)
    assert got[2]["z_score"] == pytest.approx(0.0, abs=1e-12)
    assert got[3]["z_score"] == pytest.approx(1.224745, abs=1e-6)
    assert [got[z]["rank"] for z in (3, 2, 1)] == [1, 2, 3]


def test_empty_zones_kept_with_zero(four_zones, ten_points):
    got = {r["zone_id"]: r["count"] for r in zone_counts_with_empty(ten_points, four_zones).collect()}
    assert got == {1: 4, 2: 2, 3: 3, 4: 0}


def test_unmatched_points(four_zones, ten_points):
    # (9, 9) is in no zone; the NULL position is not a valid point at all.
    assert [r["trip_id"] for r in unmatched(ten_points, four_zones).collect()] == [8]


def test_one_zone_or_equal_densities_have_no_z_score(spark, ten_points):
    one = spark.createDataFrame([(1, "one", 0.0, 2.0, 0.0, 2.0, 4)], ZONES_DDL)
    assert [r["z_score"] for r in hot_zones(ten_points, one).collect()] == [None]


def test_zero_or_null_area_gives_null_density(spark, ten_points):
    zones = spark.createDataFrame([(1, "a", 0.0, 2.0, 0.0, 2.0, 0), (2, "b", 0.0, 2.0, 0.0, 2.0, None),
                                   (3, "c", 0.0, 1.0, 5.0, 6.0, 1)], ZONES_DDL)
    got = {r["zone_id"]: r for r in hot_zones(ten_points, zones).collect()}
    assert got[1]["density"] is None and got[2]["density"] is None
    assert got[3]["density"] == 3.0 and got[3]["rank"] == 1


def test_bad_rows_match_nothing_and_are_reported(spark, ten_points):
    zones = spark.createDataFrame([
        (1, "inverted", 2.0, 0.0, 0.0, 2.0, 4),
        (2, None, None, 4.0, 0.0, 2.0, 1),
        (3, "dup", 0.0, 1.0, 5.0, 6.0, 1),
        (3, "dup", 0.0, 1.0, 5.0, 6.0, 1),
        (5, "reused", 0.0, 1.0, 5.0, 6.0, 1),
        (5, "reused", 8.0, 9.5, 8.0, 9.5, 1),
    ], ZONES_DDL)
    got = {r["zone_id"]: r["count"] for r in hot_zones(ten_points, zones).collect()}
    # Repeated identical rows act as one; a reused id sums both rectangles.
    assert got == {3: 3, 5: 4}
    problems = {(r["zone_id"], r["problem"]) for r in zone_problems(zones).collect()}
    assert problems == {(1, "inverted_bounds"), (2, "null_bounds"), (2, "null_name"),
                        (3, "repeated_row"), (5, "reused_id")}


def _inside(p, z):
    return z[2] <= p[1] <= z[3] and z[4] <= p[2] <= z[5]


def test_join_matches_brute_force_across_zone_sizes(spark):
    rng = random.Random(11)
    zones = []
    for i in range(60):
        size = rng.choice([0.0, 0.005, 0.02, 0.05, 0.3, 2.0, 40.0])
        lat, lon = 40.5 + rng.random() * 0.5, -74.2 + rng.random() * 0.5
        zones.append((i, f"z{i}", lat, lat + size, lon, lon + size * rng.random(), 1))
    zones.append((99, "everything", -90.0, 90.0, -180.0, 180.0, 1))
    zones.append((98, "far", 60.0, 61.0, 10.0, 11.0, 1))
    pts = [(j, 40.5 + rng.random() * 0.6, -74.2 + rng.random() * 0.6) for j in range(1500)]
    # Points exactly on zone corners test the inclusive edges.
    pts += [(2000 + i, z[2], z[4]) for i, z in enumerate(zones[:20])]
    pts += [(3000 + i, z[3], z[5]) for i, z in enumerate(zones[:20])]
    zdf = spark.createDataFrame(zones, ZONES_DDL)
    pdf = spark.createDataFrame(pts, POINTS_DDL).repartition(4)
    got = sorted((r["trip_id"], r["zone_id"]) for r in join_zones(pdf, zdf).collect())
    want = sorted((p[0], z[0]) for p in pts for z in zones if _inside(p, z))
    assert got == want
    no_zone = sorted(r["trip_id"] for r in unmatched(pdf, zdf.filter("zone_id != 99")).collect())
    assert no_zone == sorted(p[0] for p in pts if not any(_inside(p, z) for z in zones if z[0] != 99))


def test_overlaps_match_brute_force(spark):
    rng = random.Random(5)
    zones = []
    for i in range(40):
        size = rng.choice([0.01, 0.02, 0.1, 0.5])
        lat, lon = round(40.5 + rng.random() * 0.4, 2), round(-74.2 + rng.random() * 0.4, 2)
        zones.append((i, f"z{i}", lat, round(lat + size, 2), lon, round(lon + size, 2), 1))
    zdf = spark.createDataFrame(zones, ZONES_DDL)
    got = sorted((r["zone_id_a"], r["zone_id_b"], r["touching"]) for r in zone_overlaps(zdf).collect())
    want = []
    for a in zones:
        for b in zones:
            if a[0] < b[0]:
                lo_lat, hi_lat = max(a[2], b[2]), min(a[3], b[3])
                lo_lon, hi_lon = max(a[4], b[4]), min(a[5], b[5])
                if lo_lat <= hi_lat and lo_lon <= hi_lon:
                    want.append((a[0], b[0], hi_lat - lo_lat == 0 or hi_lon - lo_lon == 0))
    assert got == sorted(want)


def test_unusable_zone_rows_are_counted(spark, capsys):
    # Made-up zone rows: one NULL bound, two inverted, one usable.
    rows = [(1, "a", None, 1.0, 0.0, 1.0, 1), (2, "b", 2.0, 1.0, 0.0, 1.0, 1),
            (3, "c", 0.0, 1.0, 2.0, 1.0, 1), (4, "d", 0.0, 1.0, 0.0, 1.0, 1)]
    outputs.print_unusable_zones(spark.createDataFrame(rows, ZONES_SCHEMA))
    assert "1 zone row(s) with NULL bounds and 2 with inverted bounds" in capsys.readouterr().out
    outputs.print_unusable_zones(spark.createDataFrame(rows[3:], ZONES_SCHEMA))
    assert capsys.readouterr().out == ""
