"""Every job on trips without a single usable position, and on no trips at all."""

from __future__ import annotations

import inspect
import os
import shutil

import pytest
from pyspark.sql import functions as F

from gridstat.plans import jobs

JOBS = sorted(name for name, f in vars(jobs).items()
              if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not name.startswith("_"))


@pytest.fixture(scope="module", params=["no rows", "no positions"])
def folder(request, spark, data_root, tmp_path_factory):
    source = os.path.join(data_root, "sf0.001")
    made = str(tmp_path_factory.mktemp("trips"))
    for table in ("zones", "zone_weights"):
        shutil.copy(os.path.join(source, f"{table}.parquet"), made)
    trips = spark.read.parquet(os.path.join(source, "trips.parquet")).limit(0 if request.param == "no rows" else 20)
    nothing = {c: F.lit(None).cast("double") for c in ("start_lat", "start_lon", "end_lat", "end_lon")}
    trips.withColumns(nothing).coalesce(1).write.parquet(os.path.join(made, "trips.parquet"))
    return made


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_without_points(spark, folder, name):
    getattr(jobs, name)(spark, folder).collect()
