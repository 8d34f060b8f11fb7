-- DuckDB dialect; trips, zones and zone_weights are views.
-- Per pickup month and retained cell: that month's 3x3 G*, the previous calendar month's score of the cell and the change.
WITH points AS (
  SELECT strftime(pickup_ts, '%Y-%m') AS period, start_lat AS lat, start_lon AS lon FROM trips WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon)
), cells AS (
  SELECT period, CAST(trunc(lat / 1e-2) AS INTEGER) AS cell_lat, CAST(trunc(lon / 1e-2) AS INTEGER) AS cell_lon, count(*) AS cnt
  FROM points GROUP BY ALL HAVING count(*) >= 10
), hood AS (
  SELECT a.period, a.cell_lat, a.cell_lon, a.cnt,
         CAST(count(b.cnt) AS DOUBLE) AS w, CAST(coalesce(sum(b.cnt), 0) AS DOUBLE) AS l
  FROM cells a LEFT JOIN cells b
    ON abs(b.cell_lat - a.cell_lat) <= 1 AND abs(b.cell_lon - a.cell_lon) <= 1 AND b.period = a.period 
  GROUP BY ALL
), moments AS (
  SELECT period, CAST(count(*) AS DOUBLE) AS n, avg(cnt) AS mean, stddev_pop(cnt) AS sd
  FROM cells GROUP BY period
), scored AS (
  SELECT h.period, h.cell_lat, h.cell_lon, CAST(h.cnt AS BIGINT) AS count,
         CAST(h.w AS BIGINT) AS n_neighbors, CAST(h.l AS BIGINT) AS weighted_sum, h.w AS sum_weights,
         CAST(m.n AS BIGINT) AS n, m.mean, m.sd AS std,
         CASE WHEN m.n >= 2 AND m.sd > 0 AND (m.n * h.w - h.w * h.w) / (m.n - 1) > 0
              THEN (h.l - m.mean * h.w) / (m.sd * sqrt((m.n * h.w - h.w * h.w) / (m.n - 1)))
              ELSE 0.0 END AS g_score
  FROM hood h JOIN moments m ON m.period = h.period
)
, prevs AS (
  SELECT strftime(CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS period, cell_lat, cell_lon,
         g_score AS prev_g_score
  FROM scored
)
SELECT s.period AS pickup_month, s.cell_lat, s.cell_lon, s.count, s.g_score, p.prev_g_score,
       s.g_score - p.prev_g_score AS g_change
FROM scored s LEFT JOIN prevs p
  ON p.period = s.period AND p.cell_lat = s.cell_lat AND p.cell_lon = s.cell_lon
