-- DuckDB dialect; trips, zones and zone_weights are views.
-- Each valid pickup with its 0.01-degree cell, truncated toward zero.
SELECT trip_id, CAST(trunc(start_lat / 1e-2) AS INTEGER) AS cell_lat,
       CAST(trunc(start_lon / 1e-2) AS INTEGER) AS cell_lon
FROM trips
WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon)
