"""Ready-to-run jobs over a data folder.

Each function takes a Spark session and a data folder holding
``trips.parquet``, ``zones.parquet`` and ``zone_weights.parquet`` and returns
the job's result as a lazy DataFrame. Jobs that write files put them in a
fresh folder under the session's shared checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstat.functions.cells import corner_index, in_study_area
from gridstat.functions.codes import normalized_code
from gridstat.functions.geojson import point_feature
from gridstat.functions.stats import mann_kendall_z, two_sided_p
from gridstat.operators import approx, quality, reports
from gridstat.operators.adaptive_grid import adaptive_leaves, score_leaves
from gridstat.operators.autocorrelation import morans_i_by_radius
from gridstat.operators.clustering import cluster_centres
from gridstat.operators.density import density_clusters
from gridstat.operators.getis_ord import getis_ord_weighted, gi_star as score_grid, gi_star_spacetime, with_moments
from gridstat.operators.grid import (DEFAULT_MIN_COUNT, assign_cells, cell_centre, cell_grid, complete_series,
                                     valid_points)
from gridstat.operators.grid import cell_coordinates as add_cell_coordinates
from gridstat.operators.neighbours import grid_weights as grid_weight_edges
from gridstat.operators.nearest import with_nearest_zone
from gridstat.operators.neighbours import neighbourhood
from gridstat.operators.permutation import permutation_p_values
from gridstat.operators.ranking import rank_by
from gridstat.operators.regions import connected_components
from gridstat.operators.significance import false_discovery_rates
from gridstat.operators.surges import surges
from gridstat.operators.waits import median_waits, next_pickups
from gridstat.operators.zones import (ZONE_GROUP, join_zones, unmatched, usable_zones, with_density, with_zone_ids,
                                      zone_flows as flows_between_zones, zone_overlaps as overlapping_zones)
from gridstat.plans import hot_cells as hc
from gridstat.plans import hot_zones as hz
from gridstat.plans import outputs
from gridstat.plans.workspace import ensure_checkpoint_dir, fresh_folder
from gridstat.sinks.files import (read_features_ndjson, write_feature_collection, write_features_ndjson,
                                  write_partitioned)
from gridstat.sources.dataset import DataFolder
from gridstat.sources.trips import read_points, read_trips
from gridstat.sources.zones import read_zone_weights, read_zones
from gridstat.streaming import trips_stream as streams

DEV_MONTH = "2009-01"


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_points(spark, DataFolder(data_dir).trips)


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, DataFolder(data_dir).zones)


def _pickup_date() -> F.Column:
    return F.to_date("pickup_ts").alias("pickup_date")


def _pickup_month() -> F.Column:
    return F.date_format("pickup_ts", "yyyy-MM").alias("pickup_month")


# -- points and the grid -------------------------------------------------------

def scan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip row's id and pickup position, exactly as stored."""
    return _trips(spark, data_dir).select("trip_id", "start_lat", "start_lon")


def grid_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid pickup with its 0.01-degree cell (truncated toward zero)."""
    return assign_cells(_trips(spark, data_dir).select("trip_id", "start_lat", "start_lon")).select(
        "trip_id", "cell_lat", "cell_lon")


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per occupied cell, thin cells included."""
    return cell_grid(_trips(spark, data_dir))


def bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups inside the study area's box, edges inclusive."""
    t = _trips(spark, data_dir)
    return t.filter(in_study_area("start_lat", "start_lon")).select("trip_id", "start_lat", "start_lon")


def cell_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each occupied cell with its corner coordinates."""
    return add_cell_coordinates(cell_grid(_trips(spark, data_dir))).select(
        "cell_lat", "cell_lon", "latitude", "longitude")


def scan_points_glob(spark: SparkSession, data_dir: str, pattern: str = "trips*.parquet") -> DataFrame:
    """Every trip row of all files matching ``pattern`` in the folder, as one table.

    Monthly deliveries are usually separate files; a glob reads them in one
    scan (a union of the files) with the same pruning and pushdown as one file.
    """
    t = read_points(spark, f"{data_dir.rstrip('/')}/{pattern}")
    return t.select("trip_id", "start_lat", "start_lon", "file_month")


def cell_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied cells holding at least 10 pickups: the cells every score is built on."""
    return hc.retained_grid(_trips(spark, data_dir))


def neighbor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retained cell: retained cells in its 3x3 block (itself included) and their weight."""
    hood = neighbourhood(hc.retained_grid(_trips(spark, data_dir)))
    return hood.select("cell_lat", "cell_lon", F.col("n_neighbors").cast("long").alias("n_neighbors"),
                       F.col("sum_weights").cast("double").alias("sum_weights"))


def neighbor_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retained cell: its count and the pickups in its 3x3 block (the spatial lag)."""
    hood = neighbourhood(hc.retained_grid(_trips(spark, data_dir)))
    return hood.select("cell_lat", "cell_lon", "count",
                       F.col("weighted_sum").cast("long").alias("weighted_sum"))


def cell_global_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each retained cell with n, mean and population deviation of all retained counts."""
    return with_moments(hc.retained_grid(_trips(spark, data_dir))).select(
        "cell_lat", "cell_lon", "count", F.col("n").cast("long").alias("n"), "mean", "std")


def grid_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """3x3 neighbourhood edges between retained cells, self pairs included."""
    return grid_weight_edges(hc.retained_grid(_trips(spark, data_dir)))


def gi_star_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every retained cell with the parts of its 3x3 G* score."""
    return hc.gi_star_components(_trips(spark, data_dir))


def gi_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """3x3 G* of every retained cell, unranked."""
    return hc.gi_star_cells(_trips(spark, data_dir))


def gi_rook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge-neighbour G* without the cell itself, for every retained cell."""
    return hc.gi_star_cells(_trips(spark, data_dir), kernel="rook", include_self=False)


def gi_star_radius2(spark: SparkSession, data_dir: str) -> DataFrame:
    """5x5 G* (radius 2, self included) of every retained cell."""
    return hc.gi_star_cells(_trips(spark, data_dir), radius=2)


def significant_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retained cells whose 3x3 G* exceeds 1.96."""
    return hc.significant_cells(hc.gi_star_cells(_trips(spark, data_dir)))


def hot_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 50 highest-scoring cells by 3x3 G*, saved and returned as saved.

    Writes the hot-cells CSV (header, rows in rank order) and the same cells
    as one GeoJSON FeatureCollection into ``out_dir`` (a fresh folder under
    the shared folder by default), then returns the CSV read back.
    """
    out = out_dir or fresh_folder(spark, "hot-cells")
    outputs.write_hot_cells(hc.hot_cells(_trips(spark, data_dir)), out)
    saved = outputs.read_hot_cells(spark, out)
    outputs.write_geojson(saved, out)
    return saved.select("cell_lat", "cell_lon", "count", "g_score", F.col("line_no").alias("rank"))


def hot_cells_dev_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot cells from one delivering month's file only (the dev preset)."""
    t = _trips(spark, data_dir).filter(F.col("file_month") == DEV_MONTH)
    return hc.hot_cells(t)


def hot_cells_rook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot cells scored on the four edge neighbours, the cell itself excluded."""
    return hc.hot_cells(_trips(spark, data_dir), kernel="rook", include_self=False)


def hot_dropoff_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-cell job on dropoff positions."""
    return hc.hot_cells(_trips(spark, data_dir), lat="end_lat", lon="end_lon")


def hot_cells_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot cells with cells assigned by flooring."""
    return hc.hot_cells(_trips(spark, data_dir), rounding="floor")


def hot_cells_sample_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot cells with the sample standard deviation in the score."""
    return hc.hot_cells(_trips(spark, data_dir), ddof=1)


def hot_cells_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot cells counting each (trip_id, position) once."""
    t = valid_points(_trips(spark, data_dir)).select("trip_id", "start_lat", "start_lon").distinct()
    return hc.hot_cells(t)


def top10_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best of the hot cells."""
    return hc.hot_cells(_trips(spark, data_dir)).filter(F.col("rank") <= 10)


def cell_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map markers for the hot cells."""
    return reports.cell_layer(hc.hot_cells(_trips(spark, data_dir))).select(*reports.CELL_LAYER_COLUMNS)


def geojson_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One GeoJSON Point feature per retained, scored cell, written as newline-delimited GeoJSON.

    Every retained cell is exported (map tiles at scale), so each task writes
    its own lines in parallel; nothing is gathered into one document. Returns
    the written features read back, keyed by the cell their corner names.
    """
    out = out_dir or fresh_folder(spark, "features")
    scored = hc.gi_star_cells(_trips(spark, data_dir))
    write_features_ndjson(scored.select(point_feature().alias("feature")), out)
    coords = F.col("feature.geometry.coordinates")
    return read_features_ndjson(spark, out).select(
        corner_index(coords[1]).alias("cell_lat"), corner_index(coords[0]).alias("cell_lon"), "feature")


def hot_cells_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup day: 3x3 G* on that day's points and its ten top cells."""
    t = _trips(spark, data_dir).select(_pickup_date(), "start_lat", "start_lon")
    return hc.hot_cells(t, k=10, by=("pickup_date",))


def hot_cells_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month: 3x3 G* on that month's points and its 50 top cells."""
    t = _trips(spark, data_dir).select(_pickup_month(), "start_lat", "start_lon")
    return hc.hot_cells(t, k=50, by=("pickup_month",))


def hot_cell_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's 3x3 G* per pickup month beside its score in the previous calendar month.

    Shows emerging and fading hotspots. ``prev_g_score`` is NULL when the
    cell was not retained in the month before (a gap is not bridged);
    ``g_change`` is the difference. One window per cell over its months (at
    most one row per month), so the trips are scanned once.
    """
    t = _trips(spark, data_dir).select(_pickup_month(), "start_lat", "start_lon")
    scored = hc.gi_star_cells(t, by=("pickup_month",))
    w = Window.partitionBy("cell_lat", "cell_lon").orderBy("pickup_month")
    month_before = F.date_format(F.add_months(F.to_date(F.concat("pickup_month", F.lit("-01"))), -1), "yyyy-MM")
    prev = F.when(F.lag("pickup_month").over(w) == month_before, F.lag("g_score").over(w))
    return (scored.withColumn("prev_g_score", prev)
            .select("pickup_month", "cell_lat", "cell_lon", "count", "g_score", "prev_g_score",
                    (F.col("g_score") - F.col("prev_g_score")).alias("g_change")))


def persistent_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days each cell was significant, with its first and last such day."""
    t = _trips(spark, data_dir).select(_pickup_date(), "start_lat", "start_lon")
    daily = hc.significant_cells(hc.gi_star_cells(t, by=("pickup_date",)))
    return daily.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("hot_days"), F.min("pickup_date").alias("first_day"),
        F.max("pickup_date").alias("last_day"))


def hot_cells_spacetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """G* of every retained cell on every day over its 3x3 block on three days: hotspots in space and time."""
    ensure_checkpoint_dir(spark)
    t = _trips(spark, data_dir).select(_pickup_date(), "start_lat", "start_lon")
    series = complete_series(cell_grid(t, by=("pickup_date",)).checkpoint(), "pickup_date")
    return gi_star_spacetime(series, "pickup_date").select(
        "pickup_date", "cell_lat", "cell_lon", "count", "g_score", (F.col("g_score") > hc.SIGNIFICANCE).alias("is_hot"))


def hot_cell_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each retained cell's monthly G* rises or falls over the whole period (Mann-Kendall test)."""
    ensure_checkpoint_dir(spark)
    t = _trips(spark, data_dir).select(_pickup_month(), "start_lat", "start_lon")
    series = complete_series(cell_grid(t, by=("pickup_month",)).checkpoint(), "pickup_month")
    # Adding 0.0 turns -0.0 into 0.0.
    scored = score_grid(series, by=("pickup_month",)).withColumn("g", F.round("g_score", 6) + F.lit(0.0))
    by_month = F.array_sort(F.collect_list(F.struct("pickup_month", "g")))
    cells = scored.groupBy("cell_lat", "cell_lon").agg(
        F.count_if(F.col("g") > hc.SIGNIFICANCE).alias("hot_months"), F.transform(by_month, lambda x: x["g"]).alias("scores"))
    trend = (F.when(F.col("trend_z") > hc.SIGNIFICANCE, "rising").when(F.col("trend_z") < -hc.SIGNIFICANCE, "falling")
             .otherwise("steady"))
    return cells.withColumn("trend_z", mann_kendall_z("scores")).select(
        "cell_lat", "cell_lon", "hot_months", "trend_z", trend.alias("trend"))


def hot_cells_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """G* on an adaptive grid: small squares where pickups are dense, large ones where they are thin."""
    return score_leaves(adaptive_leaves(_trips(spark, data_dir))).select(
        "level", "cell_lat", "cell_lon", "count", "density", "g_score")


def hot_cold_spots(spark: SparkSession, data_dir: str, rate: float = 0.05) -> DataFrame:
    """Every retained cell's 3x3 G*, and whether it stays significant after correcting for testing all cells at once."""
    ensure_checkpoint_dir(spark)
    tests = hc.gi_star_cells(_trips(spark, data_dir)).withColumn("p", two_sided_p("g_score")).checkpoint()
    spot = (F.when((F.col("q_value") < rate) & (F.col("g_score") > 0), "hot")
            .when((F.col("q_value") < rate) & (F.col("g_score") < 0), "cold").otherwise("none"))
    # Rates this small depend on the last digits of the scores.
    tested = false_discovery_rates(tests).withColumn("q_value", F.when(F.col("q_value") >= 1e-12, F.col("q_value")).otherwise(0.0))
    return tested.select("cell_lat", "cell_lon", "count", "g_score", "q_value", spot.alias("spot"))


def clustering_by_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moran's I of the retained cells for neighbourhoods of radius 1 to 10, and the radius at which they cluster most clearly."""
    return morans_i_by_radius(hc.retained_grid(_trips(spark, data_dir)))


def cab_waits_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typical wait from a dropoff to the cab's next pickup, per dropoff cell."""
    return median_waits(next_pickups(_trips(spark, data_dir))).select(
        "cell_lat", "cell_lon", "dropoffs", "waits", "median_wait")


def hot_cells_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter vendor (codes compared without case or blanks): 3x3 G* and its 50 top cells.

    Shows whether a hotspot is seen in every feed or driven by one vendor's meters.
    """
    t = _trips(spark, data_dir).select(normalized_code("vendor_id").alias("vendor"),
                                       "start_lat", "start_lon")
    return hc.hot_cells(t, k=50, by=("vendor",))


def cell_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickups of every cell retained over the whole table (days with pickups only).

    The input of a space-time trend view of the hotspots. The cell total comes
    from the daily counts themselves (a window over one cell's days, at most a
    few hundred rows), so the table is scanned once.
    """
    t = _trips(spark, data_dir).select(_pickup_date(), "start_lat", "start_lon")
    daily = cell_grid(t, by=("pickup_date",))
    total = F.sum("count").over(Window.partitionBy("cell_lat", "cell_lon"))
    return (daily.withColumn("_total", total)
            .filter(F.col("_total") >= F.lit(DEFAULT_MIN_COUNT))
            .select("cell_lat", "cell_lon", "pickup_date", "count"))


# -- reports over the hot cells ---------------------------------------------------

def hot_cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and spread of the 50 hot cells."""
    return reports.summarize_cells(hc.hot_cells(_trips(spark, data_dir)))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-cell summary as labelled text lines."""
    return reports.summary_lines(reports.summarize_cells(hc.hot_cells(_trips(spark, data_dir))))


def score_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 x 10-cell bins of the hot cells with their summed scores."""
    return reports.heatmap_bins(hc.hot_cells(_trips(spark, data_dir)))


def g_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot-cell scores in bins of width 0.5."""
    return reports.histogram(hc.hot_cells(_trips(spark, data_dir)), "g_score", 0.5)


# -- zones -----------------------------------------------------------------------

def zone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (valid pickup, zone rectangle containing it) pair."""
    t = _trips(spark, data_dir).select("trip_id", "start_lat", "start_lon")
    return join_zones(t, _zones(spark, data_dir), zone_cols=("zone_id", "zone_name")).select(
        "trip_id", "zone_id", "zone_name")


def zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone group (zone_id, zone_name, area) with at least one match."""
    return hz.zone_counts(_trips(spark, data_dir), _zones(spark, data_dir))


def zone_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched zone groups with pickups per unit of supplied area."""
    return with_density(hz.zone_counts(_trips(spark, data_dir), _zones(spark, data_dir)))


def zone_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched zone groups with density and its z-score over all densities."""
    return _scored_zones(spark, data_dir).select(*ZONE_GROUP, "count", "density", "z_score")


def zone_counts_with_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone group of the file, zero for zones nothing matched."""
    return hz.zone_counts_with_empty(_trips(spark, data_dir), _zones(spark, data_dir))


def hot_zones(spark: SparkSession, data_dir: str, out_dir: str | None = None,
              print_report: bool = True) -> DataFrame:
    """Zone groups ranked by density, with z-scores, saved and returned as saved.

    Reports zone rows that cannot match, writes the hot-zones CSV (densest
    first; only the header when nothing matched) into ``out_dir`` (a fresh
    folder under the shared folder by default), prints the top-5 report and
    returns the CSV read back.
    """
    out = out_dir or fresh_folder(spark, "hot-zones")
    zones = _zones(spark, data_dir)
    outputs.print_unusable_zones(zones)
    outputs.write_hot_zones(hz.hot_zones(_trips(spark, data_dir), zones), out)
    saved = outputs.read_hot_zones(spark, out)
    if print_report:
        outputs.print_zone_report(saved.withColumnRenamed("line_no", "rank"))
    return saved.select(*hz.HOT_ZONE_COLUMNS, F.col("line_no").alias("rank"))


def hot_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-zone job on dropoff positions: where trips end, per unit of zone area."""
    return hz.hot_zones(_trips(spark, data_dir), _zones(spark, data_dir), lat="end_lat", lon="end_lon")


def _scored_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return hz.score_zones(hz.zone_counts(_trips(spark, data_dir), _zones(spark, data_dir)))


def zone_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored zone with its hot flag (z-score above 1.96)."""
    return hz.flag_hot(_scored_zones(spark, data_dir)).select(*ZONE_GROUP, "z_score", "is_hot")


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five densest zones."""
    return hz.hot_zones(_trips(spark, data_dir), _zones(spark, data_dir), k=5)


def zones_by_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scored zones ranked by z-score."""
    return hz.zones_by_z_score(_scored_zones(spark, data_dir))


def zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines for the five densest zones."""
    return reports.zone_report(hz.hot_zones(_trips(spark, data_dir), _zones(spark, data_dir), k=5))


def z_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone z-scores in bins of width 0.5."""
    return reports.histogram(_scored_zones(spark, data_dir), "z_score", 0.5)


def zone_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored zones with rectangles, hot flag and label."""
    zones = _zones(spark, data_dir)
    return hz.zone_layer(hz.score_zones(hz.zone_counts(_trips(spark, data_dir), zones)), zones)


def zone_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone group per pickup day."""
    return hz.zone_counts(_trips(spark, data_dir), _zones(spark, data_dir),
                          by=(_pickup_date(),)).select("pickup_date", *ZONE_GROUP, "count")


def hot_zones_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone densities and z-scores per pickup month."""
    counts = hz.zone_counts(_trips(spark, data_dir), _zones(spark, data_dir), by=(_pickup_month(),))
    return hz.score_zones(counts, by=("pickup_month",)).select(
        "pickup_month", *ZONE_GROUP, "count", "density", "z_score")


def unmatched_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickups and those inside no zone, per delivering month."""
    t = _trips(spark, data_dir).select("file_month", "start_lat", "start_lon")
    return with_zone_ids(t, _zones(spark, data_dir)).groupBy("file_month").agg(
        F.count(F.lit(1)).alias("points"), F.count_if(F.size("zone_ids") == 0).alias("unmatched"))


def nearest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pickup that lies in no zone, with its nearest zone and the distance to it."""
    on_earth = F.col("start_lat").between(-90, 90) & F.col("start_lon").between(-180, 180)
    t = _trips(spark, data_dir).select("trip_id", "start_lat", "start_lon").where(on_earth)
    zones = _zones(spark, data_dir)
    return with_nearest_zone(unmatched(t, zones), zones).select("trip_id", "zone_id", "distance_km")


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips from each pickup zone to each dropoff zone, and their share of the pickup zone's trips."""
    return flows_between_zones(_trips(spark, data_dir), _zones(spark, data_dir))


def zone_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The significant cells whose centre lies in each zone group, with the group's pickups and peak score there."""
    cells = significant_cells(spark, data_dir).withColumns({"lat": cell_centre("cell_lat"), "lon": cell_centre("cell_lon")})
    inside = join_zones(cells, _zones(spark, data_dir), "lat", "lon", zone_cols=ZONE_GROUP).drop("lat", "lon").distinct()
    group = Window.partitionBy(*ZONE_GROUP)
    return inside.select(*ZONE_GROUP, "cell_lat", "cell_lon", "count", "g_score",
                         F.sum("count").over(group).alias("zone_pickups"), F.max("g_score").over(group).alias("zone_peak"))


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of zone rectangles that overlap or touch."""
    return overlapping_zones(_zones(spark, data_dir))


def validate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone id with each problem found in its rows."""
    return quality.zone_problems(_zones(spark, data_dir))


def zone_weights_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair of zones with each problem found in its weights."""
    weights = spark.read.parquet(DataFolder(data_dir).zone_weights)
    return quality.weight_problems(weights, _zones(spark, data_dir))


def gi_star_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """G* of zone pickup counts under the analyst's zone weights."""
    folder = DataFolder(data_dir)
    zones = _zones(spark, data_dir)
    ids = usable_zones(zones).select("zone_id").distinct()
    t = _trips(spark, data_dir).select("start_lat", "start_lon")
    counts = join_zones(t, zones, zone_cols=("zone_id",)).groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("value"))
    ensure_checkpoint_dir(spark)
    # One row per zone, read three times by the score (lags, the join back and
    # the moments): checkpointing it counts the trips once.
    values = ids.join(counts, "zone_id", "left").select(
        "zone_id", F.coalesce("value", F.lit(0)).cast("long").alias("value")).checkpoint()
    w = read_zone_weights(spark, folder.zone_weights).filter(F.col("weight").isNotNull()).distinct()
    w = (w.join(ids.withColumnRenamed("zone_id", "_a"), w["zone_id"] == F.col("_a"), "left_semi")
         .join(ids.withColumnRenamed("zone_id", "_b"), F.col("neighbor_zone_id") == F.col("_b"), "left_semi"))
    scored = getis_ord_weighted(values, w, key="zone_id", value="value", src="zone_id",
                                dst="neighbor_zone_id", w="weight")
    return scored.select("zone_id", "value", "g_score")


# -- trip data quality ---------------------------------------------------------------

def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips rows failing each of the seven data checks."""
    return quality.trip_quality(read_trips(spark, DataFolder(data_dir).trips))


def quarantine_bad_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write trips with one part per reason a position is unusable; return the quarantined rows.

    The usable rows, unchanged, are the table ``reason=usable`` in ``out_dir``, which must be new.
    """
    out = out_dir or fresh_folder(spark, "quarantine")
    dealt = quality.with_reason(read_trips(spark, DataFolder(data_dir).trips))
    dealt.write.partitionBy("reason").parquet(out)
    return (spark.read.schema(dealt.schema).parquet(out).filter(F.col("reason") != quality.USABLE)
            .select("trip_id", "start_lat", "start_lon", "reason"))


def dedupe_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one copy of each distinct trip row with its copy count to ``out_dir``, which must be new; return key columns."""
    out = out_dir or fresh_folder(spark, "dedupe")
    quality.dedupe_rows(read_trips(spark, DataFolder(data_dir).trips)).write.parquet(out)
    return spark.read.parquet(out).select("trip_id", "file_month", "pickup_ts", "start_lat", "start_lon",
                                          "total_amt", "copies")


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows delivered in a later month's file than their pickup month."""
    return quality.late_rows(read_trips(spark, DataFolder(data_dir).trips))


def points_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land valid points partitioned by delivering month; return the table's rows per month."""
    out = out_dir or fresh_folder(spark, "points")
    t = valid_points(_trips(spark, data_dir)).select("trip_id", "pickup_ts", "start_lat", "start_lon",
                                                     "file_month")
    write_partitioned(t, out, ["file_month"])
    # The explicit schema also reads a table that got no points.
    return (spark.read.schema(t.schema).parquet(out).groupBy("file_month").agg(F.count(F.lit(1)).alias("points")))


# -- written results ------------------------------------------------------------------

def full_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hot cells and hot zones over all months, every output written; the run summary."""
    folder = DataFolder(data_dir)
    out = out_dir or fresh_folder(spark, "run")
    return outputs.full_run(spark, folder.trips, folder.zones, out)


def sink_cells_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the hot-cells CSV and read it back with line numbers."""
    out = out_dir or fresh_folder(spark, "cells-csv")
    outputs.write_hot_cells(hc.hot_cells(_trips(spark, data_dir)), out)
    return outputs.read_hot_cells(spark, out)


def sink_zones_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the hot-zones CSV and read it back with line numbers."""
    out = out_dir or fresh_folder(spark, "zones-csv")
    outputs.write_hot_zones(hz.hot_zones(_trips(spark, data_dir), _zones(spark, data_dir)), out)
    return outputs.read_hot_zones(spark, out)


def sink_geojson(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the hot cells as one FeatureCollection and read its features back."""
    out = out_dir or fresh_folder(spark, "geojson")
    feats = hc.hot_cells(_trips(spark, data_dir)).select("rank", point_feature().alias("feature"))
    write_feature_collection(feats, f"{out}/{outputs.GEOJSON_FILE}")
    return outputs.read_geojson(spark, out)


def scan_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the full job, then reload its saved hot cells (and check the zones file)."""
    out = out_dir or fresh_folder(spark, "results")
    full_run(spark, data_dir, out).collect()
    # Both files must exist (a missing one raises naming it); a header-only
    # zones file reads as zero rows.
    cells, _zones_saved = outputs.read_results(spark, out)
    return cells



# -- sketches, regions, permutations and clusters -------------------------------------

def approx_occupied_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct occupied cells (HyperLogLog++, 1% error)."""
    return approx.approx_distinct_cells(assign_cells(_trips(spark, data_dir).select("start_lat", "start_lon")))


def approx_cell_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of per-cell counts."""
    return approx.approx_count_quantiles(cell_grid(_trips(spark, data_dir)))


def approx_heavy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with at least 1% of all pickups, from one frequent-items pass."""
    return approx.approx_heavy_cells(assign_cells(_trips(spark, data_dir).select("start_lat", "start_lon")))


def approx_hot_cells_sampled(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                             seed: int = 42) -> DataFrame:
    """Hot cells estimated from a 10% Bernoulli sample of the trips.

    ``est_count`` scales the sample count back up. ``g_low`` and ``g_high``
    bound the score on all trips; where few cells have many pickups they lie
    far apart, and the cells can be trusted but not their scores.
    """
    ensure_checkpoint_dir(spark)
    sample = approx.sampled_points(_trips(spark, data_dir).select("start_lat", "start_lon"), fraction, seed)
    scores = approx.sampled_scores(cell_grid(sample).checkpoint(), fraction)
    return rank_by(scores, "g_score", hc.CELL_KEYS, hc.DEFAULT_TOP_K).select(
        "cell_lat", "cell_lon", F.round(F.col("count") / F.lit(fraction)).cast("long").alias("est_count"),
        "g_score", "g_low", "g_high", F.col("rank").cast("int").alias("rank"))


def _significant_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return hc.significant_cells(hc.gi_star_cells(_trips(spark, data_dir)))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significant cells grouped into regions touching by edge or corner."""
    return connected_components(_significant_scored(spark, data_dir))


def hotspot_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: cells, pickups, peak score and the peak cell."""
    ensure_checkpoint_dir(spark)
    # Scored once: both the regions and the per-region sums read this copy.
    sig = _significant_scored(spark, data_dir).checkpoint()
    regions = connected_components(sig)
    joined = regions.join(sig, ["cell_lat", "cell_lon"])
    peak_order = F.struct(-F.round("g_score", 6), "cell_lat", "cell_lon")
    return joined.groupBy("region_lat", "region_lon").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("count").cast("long").alias("total_count"),
        F.max("g_score").alias("max_g"),
        F.min_by(F.struct("cell_lat", "cell_lon"), peak_order).alias("peak")).select(
        "region_lat", "region_lon", "cells", "total_count", "max_g",
        F.col("peak.cell_lat").alias("peak_lat"), F.col("peak.cell_lon").alias("peak_lon"))


def gi_star_pseudo_p(spark: SparkSession, data_dir: str, permutations: int = 99) -> DataFrame:
    """3x3 G* of every retained cell with its permutation pseudo p-value."""
    return permutation_p_values(hc.retained_grid(_trips(spark, data_dir)), permutations)


def pickup_cluster_centers(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """k-means centres of pickup positions inside the study area, with their sizes."""
    return cluster_centres(_trips(spark, data_dir), k=k)


def pickup_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the square of cells and the one to three days whose pickups most exceed what place and date lead one to expect."""
    return surges(_trips(spark, data_dir)).withColumnRenamed("points", "pickups")


def pickup_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions in dense pickup areas of any shape: at least 0.2% of all pickups within 250 m, or next to such a place."""
    found = density_clusters(_trips(spark, data_dir))
    return found.select(F.col("lat").alias("start_lat"), F.col("lon").alias("start_lon"), F.col("points").alias("pickups"),
                        "is_core", "cluster_lat", "cluster_lon")


# -- streams over the trips folder -------------------------------------------------------

def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = fresh_folder(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def stream_points_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips into a points table (and a quarantine); return the points landed."""
    out, ck = _stream_dirs(spark, "stream-points")
    streams.run_points_ingest(spark, DataFolder(data_dir).trips_glob, out, ck)
    return streams.read_points(spark, out)


def stream_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips into running per-cell counts; return the current counts."""
    out, ck = _stream_dirs(spark, "stream-cells")
    streams.run_cell_counts(spark, DataFolder(data_dir).trips_glob, out, ck)
    return streams.read_cell_counts(spark, out)


def stream_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips and refresh the top-50 hot cells after each batch; return the latest."""
    out, ck = _stream_dirs(spark, "stream-hot")
    streams.run_hot_cells(spark, DataFolder(data_dir).trips_glob, out, ck)
    return streams.read_hot_cells(spark, out)


def stream_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips against the static zone table; return the current zone counts."""
    out, ck = _stream_dirs(spark, "stream-zones")
    streams.run_zone_counts(spark, DataFolder(data_dir).trips_glob, _zones(spark, data_dir), out, ck)
    return streams.read_zone_counts(spark, out)


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips passing each trip_id on once; return what was passed on."""
    out, ck = _stream_dirs(spark, "stream-dedupe")
    streams.run_dedupe_trips(spark, DataFolder(data_dir).trips_glob, out, ck)
    return streams.read_deduped(spark, out)


def stream_daily_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-day cell counts with a watermark; return the current counts, open days included."""
    out, ck = _stream_dirs(spark, "stream-daily")
    streams.run_daily_cell_counts(spark, DataFolder(data_dir).trips_glob, out, ck)
    return streams.read_daily_cell_counts(spark, out)
