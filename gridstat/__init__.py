"""gridstat: find where geolocated events concentrate, on Spark.

Points are binned onto a latitude/longitude grid and each busy cell is scored
against its neighbours with the Getis-Ord G* statistic; points are matched to
named rectangles and those are ranked by density and z-score. Every operator
is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the work stays distributed from the Parquet scan to the sink.

Layout:

- ``gridstat.functions``: column expressions (cell indexes, validity tests,
  the G* formula, GeoJSON structs, report formatting).
- ``gridstat.operators``: grid counting, neighbourhoods, G*, zone matching,
  ranking, data quality, regions, sketches, clustering.
- ``gridstat.sources`` / ``gridstat.sinks``: readers and writers.
- ``gridstat.plans``: end-to-end batch jobs.
- ``gridstat.streaming``: Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
