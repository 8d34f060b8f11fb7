"""Grid-free view of where pickups concentrate: k-means cluster centres.

Spark ML's k-means (k-means|| initialisation, Lloyd iterations) runs each
iteration as one distributed pass over the points; only the k centres
travel to the driver. Positions outside the study area - (0, 0), swapped or
scaled coordinates - would drag centres away, so only points inside the box
are clustered.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.functions.cells import in_study_area, is_valid_position


CENTRES = "cluster_id int, center_lat double, center_lon double, points long"


def cluster_centres(points: DataFrame, k: int = 8, lat: str = "start_lat", lon: str = "start_lon",
                    seed: int = 17, max_iter: int = 200, box: dict | None = None) -> DataFrame:
    """``cluster_id, center_lat, center_lon, points``; no rows when no position is usable.

    Raises when the centres still move after ``max_iter`` rounds, rather than
    returning unfinished ones.
    """
    spark = points.sparkSession
    usable = points.select(lat, lon).filter(is_valid_position(lat, lon) & in_study_area(lat, lon, box))
    if usable.isEmpty():
        return spark.createDataFrame([], CENTRES)
    features = VectorAssembler(inputCols=[lat, lon], outputCol="features").transform(usable)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster_id").fit(features)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"the cluster centres still move after {max_iter} rounds")
    sizes = model.transform(features).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("points"))
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster_id int, center_lat double, center_lon double")
    return (centres.join(sizes, "cluster_id", "left")
            .select("cluster_id", "center_lat", "center_lon",
                    F.coalesce("points", F.lit(0)).cast("long").alias("points")))
