-- DuckDB dialect; trips, zones and zone_weights are views.
-- Per pickup month: zone counts, densities and that month's z-scores.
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
), counts AS (
  SELECT strftime(pickup_ts, '%Y-%m') AS pickup_month, zone_id, zone_name, area, count(*) AS cnt
  FROM matches GROUP BY ALL
), dens AS (
  SELECT *, CASE WHEN area <> 0 THEN cnt / area END AS density FROM counts
), moments AS (
  SELECT pickup_month, count(density) AS n, avg(density) AS mean, stddev_pop(density) AS sd
  FROM dens GROUP BY pickup_month
)
SELECT d.pickup_month, zone_id, zone_name, area, CAST(cnt AS BIGINT) AS count, density,
       CASE WHEN density IS NOT NULL AND n >= 2 AND sd > 0 THEN (density - mean) / sd END AS z_score
FROM dens d JOIN moments m ON m.pickup_month = d.pickup_month
