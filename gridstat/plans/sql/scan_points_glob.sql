-- DuckDB dialect; trips, zones and zone_weights are views.
-- Every trips row (all files of the table) with its id, pickup position and delivering month.
SELECT trip_id, start_lat, start_lon, file_month FROM trips
