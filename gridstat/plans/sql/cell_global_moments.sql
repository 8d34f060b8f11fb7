-- DuckDB dialect; trips, zones and zone_weights are views.
-- Each retained cell with n, mean and population deviation of all retained counts.
WITH points AS (
  SELECT start_lat AS lat, start_lon AS lon FROM trips WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon)
), cells AS (
  SELECT CAST(trunc(lat / 1e-2) AS INTEGER) AS cell_lat, CAST(trunc(lon / 1e-2) AS INTEGER) AS cell_lon, count(*) AS cnt
  FROM points GROUP BY ALL HAVING count(*) >= 10
), hood AS (
  SELECT a.cell_lat, a.cell_lon, CAST(a.cnt AS BIGINT) AS count,
         count(b.cnt) AS n_neighbors, CAST(count(b.cnt) AS DOUBLE) AS sum_weights,
         CAST(sum(b.cnt) AS BIGINT) AS weighted_sum
  FROM cells a JOIN cells b
    ON abs(b.cell_lat - a.cell_lat) <= 1 AND abs(b.cell_lon - a.cell_lon) <= 1
  GROUP BY a.cell_lat, a.cell_lon, a.cnt
), moments AS (
  SELECT count(*) AS n, avg(cnt) AS mean, stddev_pop(cnt) AS std FROM cells
)
SELECT c.cell_lat, c.cell_lon, CAST(c.cnt AS BIGINT) AS count, m.n, m.mean, m.std FROM cells c, moments m
