-- DuckDB dialect; trips, zones and zone_weights are views.
-- G* of zone pickup counts under the analyst's zone weights.
WITH points AS (
  SELECT trip_id, file_month, pickup_ts, start_lat AS lat, start_lon AS lon FROM trips
  WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon)
), zone_rows AS (
  SELECT DISTINCT zone_id, zone_name, min_lat, max_lat, min_lon, max_lon, area FROM zones
  WHERE min_lat IS NOT NULL AND max_lat IS NOT NULL AND min_lon IS NOT NULL AND max_lon IS NOT NULL
    AND NOT isnan(min_lat) AND NOT isnan(max_lat) AND NOT isnan(min_lon) AND NOT isnan(max_lon)
    AND min_lat <= max_lat AND min_lon <= max_lon
), matches AS (
  SELECT p.trip_id, p.file_month, p.pickup_ts, p.lat, p.lon, z.zone_id, z.zone_name, z.area
  FROM points p JOIN zone_rows z
    ON p.lat BETWEEN z.min_lat AND z.max_lat AND p.lon BETWEEN z.min_lon AND z.max_lon
), ids AS (
  SELECT DISTINCT zone_id FROM zone_rows
), vals AS (
  SELECT i.zone_id, CAST(coalesce(c.cnt, 0) AS BIGINT) AS value
  FROM ids i LEFT JOIN (SELECT zone_id, count(*) AS cnt FROM matches GROUP BY zone_id) c USING (zone_id)
), w AS (
  SELECT zone_id AS i, neighbor_zone_id AS j, sum(weight) AS w
  FROM (SELECT DISTINCT zone_id, neighbor_zone_id, weight FROM zone_weights
        WHERE weight IS NOT NULL AND zone_id IN (SELECT zone_id FROM ids)
          AND neighbor_zone_id IN (SELECT zone_id FROM ids))
  GROUP BY ALL
), lag AS (
  SELECT w.i, sum(w.w * v.value) AS l, sum(w.w) AS ws, sum(w.w * w.w) AS q
  FROM w JOIN vals v ON v.zone_id = w.j GROUP BY w.i
), moments AS (
  SELECT CAST(count(*) AS DOUBLE) AS n, avg(value) AS mean, stddev_pop(value) AS sd FROM vals
), parts AS (
  SELECT v.zone_id, v.value, coalesce(l, 0) AS l, coalesce(ws, 0) AS ws, coalesce(q, 0) AS q
  FROM vals v LEFT JOIN lag ON lag.i = v.zone_id
)
SELECT zone_id, value,
       CASE WHEN n >= 2 AND sd > 0 AND (n * q - ws * ws) / (n - 1) > 1e-9 * n * q
            THEN (l - mean * ws) / (sd * sqrt((n * q - ws * ws) / (n - 1))) ELSE 0.0 END AS g_score
FROM parts, moments
