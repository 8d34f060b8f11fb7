-- DuckDB dialect; trips, zones and zone_weights are views.
-- Map markers for the top 50 cells.
WITH points AS (
  SELECT start_lat AS lat, start_lon AS lon FROM trips WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon)
), cells AS (
  SELECT CAST(trunc(lat / 1e-2) AS INTEGER) AS cell_lat, CAST(trunc(lon / 1e-2) AS INTEGER) AS cell_lon, count(*) AS cnt
  FROM points GROUP BY ALL HAVING count(*) >= 10
), hood AS (
  SELECT a.cell_lat, a.cell_lon, a.cnt,
         CAST(count(b.cnt) AS DOUBLE) AS w, CAST(coalesce(sum(b.cnt), 0) AS DOUBLE) AS l
  FROM cells a LEFT JOIN cells b
    ON abs(b.cell_lat - a.cell_lat) <= 1 AND abs(b.cell_lon - a.cell_lon) <= 1 
  GROUP BY ALL
), moments AS (
  SELECT CAST(count(*) AS DOUBLE) AS n, avg(cnt) AS mean, stddev_pop(cnt) AS sd
  FROM cells
), scored AS (
  SELECT h.cell_lat, h.cell_lon, CAST(h.cnt AS BIGINT) AS count,
         CAST(h.w AS BIGINT) AS n_neighbors, CAST(h.l AS BIGINT) AS weighted_sum, h.w AS sum_weights,
         CAST(m.n AS BIGINT) AS n, m.mean, m.sd AS std,
         CASE WHEN m.n >= 2 AND m.sd > 0 AND (m.n * h.w - h.w * h.w) / (m.n - 1) > 0
              THEN (h.l - m.mean * h.w) / (m.sd * sqrt((m.n * h.w - h.w * h.w) / (m.n - 1)))
              ELSE 0.0 END AS g_score
  FROM hood h JOIN moments m ON TRUE
)
, top AS (
SELECT cell_lat, cell_lon, count, g_score,
       CAST(row_number() OVER (ORDER BY round(g_score, 6) DESC, cell_lat, cell_lon) AS INTEGER) AS rank
FROM scored
QUALIFY rank <= 50
)
SELECT cell_lat, cell_lon, cell_lat * 1e-2 AS latitude, cell_lon * 1e-2 AS longitude, count, g_score FROM top
