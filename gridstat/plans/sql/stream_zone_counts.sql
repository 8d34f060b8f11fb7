-- DuckDB dialect; trips, zones and zone_weights are views.
-- Running per-zone counts after the whole feed.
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
)
SELECT zone_id, zone_name, area, count(*) AS count FROM matches GROUP BY ALL
