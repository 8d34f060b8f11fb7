"""Structured Streaming versions of the grid and zone jobs.

Trip files arriving in a folder are read as a stream with the trips schema.
Every job keeps its progress (and any running state, such as cell counts or
seen trip ids) in a checkpoint folder, and writes its output so that a batch
replayed after a failure replaces its own earlier attempt. Tables of records
are partitioned by micro-batch id, and a batch overwrites only its own
partition. Running counts are kept the same way: a batch adds the rows it
changed, and readers take the latest row of each key, so they find a complete
table at any moment, also while a batch is written or after it died. Every
``MERGE_EVERY`` batches the whole table is written as one part; older parts are
not read from then on and may be deleted. A restart with the same checkpoint
therefore resumes without losing or doubling any record.

``run_*`` functions start a query; with ``available_now=True`` (the default)
they process every file present and stop, otherwise they keep running and
return the live query. ``read_*`` functions read the current output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridstat.functions.cells import is_valid_position
from gridstat.operators.getis_ord import gi_star
from gridstat.operators.grid import assign_cells, count_cells, retain_cells
from gridstat.operators.quality import position_reason
from gridstat.operators.ranking import rank_by
from gridstat.operators.zones import ZONE_GROUP, count_zones, join_zones
from gridstat.plans.workspace import ensure_checkpoint_dir
from gridstat.sources.trips import TRIPS_SCHEMA

BATCH = "batch_id"
WHOLE = "is_whole"
MERGE_EVERY = 20
CELL_COUNTS = "cell_lat int, cell_lon int, count long"
ZONE_COUNTS = "zone_id long, zone_name string, area int, count long"

# State store classes. Running state (cell counts, every trip id seen) grows
# with the feed; RocksDB keeps it on executor disk, backed up to the
# checkpoint, instead of in executor memory.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
MEMORY_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def trip_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip records from the files of a folder or glob, as they arrive."""
    reader = spark.readStream.schema(TRIPS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partition of ``path`` (idempotent on replay)."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def _start(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
           output_mode: str, available_now: bool, name: str | None) -> StreamingQuery:
    """Start the query; unless the session names its own state store, use RocksDB.

    A query takes its settings from a copy of the session made when it
    starts (and keeps the state store recorded in its checkpoint), so the
    session's own setting is put back right after the start.
    """
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    conf = stream.sparkSession.conf
    chosen = conf.get(STATE_STORE_CONF, None)
    if chosen is None:
        conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    try:
        query = writer.start()
    finally:
        if chosen is None:
            conf.unset(STATE_STORE_CONF)
    if available_now:
        query.awaitTermination()
    return query


def _parts(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows that count: the last whole table and what later batches changed (those ahead of ``before``)."""
    rows = spark.read.schema(f"{schema}, {WHOLE} boolean, {BATCH} long").parquet(path)
    if before is not None:
        rows = rows.where(F.col(BATCH) < before)
    whole = rows.where(WHOLE).agg(F.max(BATCH)).first()[0]
    return rows if whole is None else rows.where(F.col(BATCH) >= whole)


def _latest(rows: DataFrame) -> DataFrame:
    """One row per key. Counts only grow, so the largest is the latest."""
    keys = [c for c in rows.columns if c not in ("count", WHOLE, BATCH)]
    return rows.groupBy(*keys).agg(F.max("count").alias("count"))


def _upsert(changed: DataFrame, path: str, batch_id: int, schema: str) -> None:
    """Add the counts that a batch changed; from time to time write the whole table instead."""
    is_whole = batch_id > 0 and batch_id % MERGE_EVERY == 0
    if is_whole:
        ensure_checkpoint_dir(changed.sparkSession)
        earlier = _latest(_parts(changed.sparkSession, path, schema, before=batch_id))
        changed = _latest(earlier.unionByName(changed)).checkpoint()
    (changed.withColumns({WHOLE: F.lit(is_whole), BATCH: F.lit(batch_id).cast("long")})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(WHOLE, BATCH).parquet(path))


# -- landing points -------------------------------------------------------------------

def run_points_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append pickup points to one part of the table ``out_dir``, and rows with a NULL
    or non-finite position, with their reason, to its quarantine part."""
    stream = trip_stream(spark, source, max_files_per_trigger)

    point_columns = ("trip_id", "file_month", "start_lat", "start_lon", "pickup_ts")

    def land(batch: DataFrame, batch_id: int) -> None:
        # One write deals the rows out to both tables, so the batch is read once and never held.
        usable = is_valid_position("start_lat", "start_lon")
        rest = [F.when(~usable, F.col(c)).alias(c) for c in batch.columns if c not in point_columns]
        dealt = batch.select(*point_columns, *rest,
                             F.when(~usable, position_reason("start_lat", "start_lon")).alias("reason"),
                             F.lit(batch_id).cast("long").alias(BATCH),
                             F.when(usable, "points").otherwise("quarantine").alias("landed"))
        (dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("landed", BATCH).parquet(out_dir))

    return _start(stream, checkpoint, land, "append", available_now, None)


def _landed(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    schema = T.StructType([*TRIPS_SCHEMA, T.StructField("reason", T.StringType()),
                           T.StructField("landed", T.StringType()), T.StructField(BATCH, T.LongType())])
    return spark.read.schema(schema).parquet(out_dir).filter(F.col("landed") == table)


def read_points(spark: SparkSession, out_dir: str) -> DataFrame:
    return _landed(spark, out_dir, "points").select("trip_id", "file_month", "start_lat", "start_lon")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows without a usable position, whole, each with its reason."""
    return _landed(spark, out_dir, "quarantine").drop("landed", BATCH)


# -- running cell and zone counts ---------------------------------------------------------

def run_cell_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-cell counts in state, and those that each batch changes in the table ``out_dir/cell_counts``."""
    points = trip_stream(spark, source, max_files_per_trigger).select("start_lat", "start_lon")
    counts = count_cells(assign_cells(points))

    def refresh(cells: DataFrame, batch_id: int) -> None:
        _upsert(cells, f"{out_dir}/cell_counts", batch_id, CELL_COUNTS)

    return _start(counts, checkpoint, refresh, "update", available_now, None)


def read_cell_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts of all occupied cells as of the latest batch."""
    return _latest(_parts(spark, f"{out_dir}/cell_counts", CELL_COUNTS))


def run_hot_cells(spark: SparkSession, source: str, out_dir: str, checkpoint: str, k: int = 50,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-cell counts in state and write the top-``k`` hot cells anew after each batch.

    Each batch first adds the counts it changed and scores the table as written,
    so the running counts are evaluated once.
    """
    points = trip_stream(spark, source, max_files_per_trigger).select("start_lat", "start_lon")
    counts = count_cells(assign_cells(points))

    def refresh(cells: DataFrame, batch_id: int) -> None:
        _upsert(cells, f"{out_dir}/cell_counts", batch_id, CELL_COUNTS)
        top = rank_by(gi_star_cells_from_counts(read_cell_counts(spark, out_dir)), "g_score",
                      ("cell_lat", "cell_lon"), k)
        _write_batch(top.select("cell_lat", "cell_lon", "count", "g_score", F.col("rank").cast("int").alias("rank")),
                     f"{out_dir}/hot_cells", batch_id)

    return _start(counts, checkpoint, refresh, "update", available_now, None)


def gi_star_cells_from_counts(counts: DataFrame, min_count: int = 10) -> DataFrame:
    """3x3 G* of the retained cells of an already counted grid."""
    return gi_star(retain_cells(counts, min_count)).select("cell_lat", "cell_lon", "count", "g_score")


def read_hot_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hot cells as of the latest batch."""
    lists = spark.read.schema(f"{CELL_COUNTS}, g_score double, rank int, {BATCH} long").parquet(f"{out_dir}/hot_cells")
    latest = lists.agg(F.max(BATCH)).first()[0]
    return lists.where(F.col(BATCH) == F.lit(latest)).drop(BATCH)


def run_zone_counts(spark: SparkSession, source: str, zones: DataFrame, out_dir: str, checkpoint: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Current per-zone counts against a static zone table, in the table ``out_dir/zone_counts``."""
    points = trip_stream(spark, source, max_files_per_trigger).select("start_lat", "start_lon")
    counts = count_zones(join_zones(points, zones, zone_cols=ZONE_GROUP))

    def refresh(matched: DataFrame, batch_id: int) -> None:
        _upsert(matched, f"{out_dir}/zone_counts", batch_id, ZONE_COUNTS)

    return _start(counts, checkpoint, refresh, "update", available_now, None)


def read_zone_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(_parts(spark, f"{out_dir}/zone_counts", ZONE_COUNTS)).select(*ZONE_GROUP, "count")


# -- de-duplication and daily counts ---------------------------------------------------

def run_dedupe_trips(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pass on each trip_id once; seen ids live in the checkpointed state."""
    stream = trip_stream(spark, source, max_files_per_trigger).dropDuplicates(["trip_id"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out_dir}/trips", batch_id)

    return _start(stream, checkpoint, emit, "append", available_now, None)


def read_deduped(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(TRIPS_SCHEMA).parquet(f"{out_dir}/trips").select("trip_id", "file_month", "start_lat", "start_lon",
                                                          "total_amt")


def run_daily_cell_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          lateness: str = "3 days", available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Current per-day cell counts in the table ``out_dir/daily_cell_counts``, open days included.

    Records whose pickup time is more than ``lateness`` behind the latest pickup
    seen may be dropped. Pickup times have no time zone: a day is the calendar day
    they name, whatever the session's zone.
    """
    ensure_checkpoint_dir(spark)
    named = F.make_timestamp_ltz(F.year("pickup_ts"), F.month("pickup_ts"), F.day("pickup_ts"), F.hour("pickup_ts"),
                                 F.minute("pickup_ts"), F.second("pickup_ts"), F.lit("UTC"))
    points = (trip_stream(spark, source, max_files_per_trigger)
              .select(named.alias("event_time"), "start_lat", "start_lon")
              .filter(is_valid_position("start_lat", "start_lon"))
              .withWatermark("event_time", lateness))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("day.start")) / 86400).cast("int"))
    daily = (assign_cells(points).groupBy(F.window("event_time", "1 day").alias("day"), "cell_lat", "cell_lon")
             .agg(F.count(F.lit(1)).alias("count"))
             .select("cell_lat", "cell_lon", "count", day.alias("pickup_date")))
    path, keys = f"{out_dir}/daily_cell_counts", ["pickup_date", "cell_lat", "cell_lon"]

    def merge(changed: DataFrame, batch_id: int) -> None:
        # Only the days with changed cells are written again, with their other cells.
        changed = changed.checkpoint()
        if batch_id > 0:
            before = read_daily_cell_counts(spark, out_dir).join(changed.select("pickup_date").distinct(), "pickup_date",
                                                                 "left_semi")
            changed = changed.unionByName(before.join(changed, keys, "left_anti")).checkpoint()
        (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("pickup_date").parquet(path))

    return _start(daily, checkpoint, merge, "update", available_now, None)


def read_daily_cell_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.schema("cell_lat int, cell_lon int, count long, pickup_date date")
            .parquet(f"{out_dir}/daily_cell_counts").select("pickup_date", "cell_lat", "cell_lon", "count"))
