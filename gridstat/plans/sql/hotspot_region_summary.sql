-- DuckDB dialect; trips, zones and zone_weights are views.
-- Per hotspot region: cells, pickups, peak score and peak cell.
WITH RECURSIVE points AS (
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
, sig AS (
  SELECT cell_lat, cell_lon, count, g_score FROM scored WHERE g_score > 1.96
), links AS (
  SELECT a.cell_lat AS a_lat, a.cell_lon AS a_lon, b.cell_lat AS b_lat, b.cell_lon AS b_lon
  FROM sig a JOIN sig b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
), reach(a_lat, a_lon, b_lat, b_lon) AS (
  SELECT * FROM links
  UNION
  SELECT r.a_lat, r.a_lon, l.b_lat, l.b_lon FROM reach r JOIN links l ON l.a_lat = r.b_lat AND l.a_lon = r.b_lon
), region AS (
  SELECT a_lat AS cell_lat, a_lon AS cell_lon, min({'lat': b_lat, 'lon': b_lon}) AS root FROM reach GROUP BY 1, 2
)
SELECT root.lat AS region_lat, root.lon AS region_lon, count(*) AS cells, CAST(sum(s.count) AS BIGINT) AS total_count,
       max(s.g_score) AS max_g,
       arg_min(s.cell_lat, (-round(s.g_score, 6), s.cell_lat, s.cell_lon)) AS peak_lat,
       arg_min(s.cell_lon, (-round(s.g_score, 6), s.cell_lat, s.cell_lon)) AS peak_lon
FROM region r JOIN sig s USING (cell_lat, cell_lon)
GROUP BY 1, 2
