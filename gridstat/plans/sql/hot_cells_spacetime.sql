-- DuckDB dialect; trips, zones and zone_weights are views.
-- G* of every cell with at least 10 valid pickups, on every day, over 3x3 cells and three days.
WITH points AS (
  SELECT CAST(pickup_ts AS DATE) AS pickup_date,
         CAST(trunc(start_lat / 1e-2) AS INTEGER) AS cell_lat, CAST(trunc(start_lon / 1e-2) AS INTEGER) AS cell_lon
  FROM trips WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon)
), cells AS (
  SELECT cell_lat, cell_lon FROM points GROUP BY ALL HAVING count(*) >= 10
), days AS (
  SELECT DISTINCT pickup_date FROM points
), daily AS (
  SELECT pickup_date, cell_lat, cell_lon, count(*) AS cnt FROM points GROUP BY ALL
), series AS (
  SELECT d.pickup_date, c.cell_lat, c.cell_lon, coalesce(p.cnt, 0) AS cnt
  FROM cells c CROSS JOIN days d LEFT JOIN daily p USING (pickup_date, cell_lat, cell_lon)
), shifted AS (
  SELECT s.pickup_date + CAST(t.v AS INTEGER) AS pickup_date, s.cell_lat + y.v AS cell_lat, s.cell_lon + x.v AS cell_lon, s.cnt
  FROM series s, (VALUES (-1), (0), (1)) t(v), (VALUES (-1), (0), (1)) y(v), (VALUES (-1), (0), (1)) x(v)
), hood AS (
  SELECT pickup_date, cell_lat, cell_lon, CAST(count(*) AS DOUBLE) AS w, CAST(sum(cnt) AS DOUBLE) AS l
  FROM shifted GROUP BY ALL
), moments AS (
  SELECT CAST(count(*) AS DOUBLE) AS n, avg(cnt) AS mean, stddev_pop(cnt) AS sd FROM series
), scored AS (
  SELECT s.*, CASE WHEN m.n >= 2 AND m.sd > 0 AND (m.n * h.w - h.w * h.w) / (m.n - 1) > 0
                   THEN (h.l - m.mean * h.w) / (m.sd * sqrt((m.n * h.w - h.w * h.w) / (m.n - 1)))
                   ELSE 0.0 END AS g_score
  FROM series s JOIN hood h USING (pickup_date, cell_lat, cell_lon) JOIN moments m ON TRUE
)
SELECT pickup_date, cell_lat, cell_lon, CAST(cnt AS BIGINT) AS count, g_score, g_score > 1.96 AS is_hot FROM scored
