-- DuckDB dialect; trips, zones and zone_weights are views.
-- Pickups inside the study area's box, all four edges inclusive.
SELECT trip_id, start_lat, start_lon FROM trips
WHERE start_lat BETWEEN 40.49 AND 40.92 AND start_lon BETWEEN -74.27 AND -73.68
  AND NOT isnan(start_lat) AND NOT isnan(start_lon)
