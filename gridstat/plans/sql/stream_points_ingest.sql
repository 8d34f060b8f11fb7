-- DuckDB dialect; trips, zones and zone_weights are views.
-- Every trips row with a usable pickup position, once.
SELECT trip_id, file_month, start_lat, start_lon FROM trips
WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon)
