-- DuckDB dialect; trips, zones and zone_weights are views.
-- Every trips row's id and pickup position, unchanged.
SELECT trip_id, start_lat, start_lon FROM trips
