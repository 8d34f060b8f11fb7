-- DuckDB dialect; trips, zones and zone_weights are views.
-- Trips rows with an unusable position and the first reason.
WITH t AS (
  SELECT trip_id, start_lat, start_lon,
    CASE WHEN start_lat IS NULL OR start_lon IS NULL THEN 'null_position'
         WHEN NOT isfinite(start_lat) OR NOT isfinite(start_lon) THEN 'non_finite_position'
         WHEN start_lat = 0 AND start_lon = 0 THEN 'zero_position'
         WHEN abs(start_lat) > 90 OR abs(start_lon) > 180 THEN 'out_of_range' END AS reason
  FROM trips
)
SELECT trip_id, start_lat, start_lon, reason FROM t WHERE reason IS NOT NULL
