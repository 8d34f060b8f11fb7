-- DuckDB dialect; trips, zones and zone_weights are views.
-- Unordered pairs of distinct usable zone rows whose closed rectangles meet.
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
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY zone_id, zone_name NULLS FIRST, min_lat, min_lon, max_lat, max_lon,
                                        area NULLS FIRST) AS o
  FROM zone_rows
)
SELECT a.zone_id AS zone_id_a, a.zone_name AS zone_name_a, b.zone_id AS zone_id_b, b.zone_name AS zone_name_b,
       (least(a.max_lat, b.max_lat) - greatest(a.min_lat, b.min_lat) = 0
        OR least(a.max_lon, b.max_lon) - greatest(a.min_lon, b.min_lon) = 0) AS touching
FROM ordered a JOIN ordered b
  ON a.o < b.o AND greatest(a.min_lat, b.min_lat) <= least(a.max_lat, b.max_lat)
 AND greatest(a.min_lon, b.min_lon) <= least(a.max_lon, b.max_lon)
