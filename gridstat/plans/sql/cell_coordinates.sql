-- DuckDB dialect; trips, zones and zone_weights are views.
-- Each occupied cell with the corner nearest the origin.
WITH cells AS (
  SELECT DISTINCT CAST(trunc(start_lat / 1e-2) AS INTEGER) AS cell_lat,
         CAST(trunc(start_lon / 1e-2) AS INTEGER) AS cell_lon
  FROM trips
  WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon)
)
SELECT cell_lat, cell_lon, cell_lat * 1e-2 AS latitude, cell_lon * 1e-2 AS longitude FROM cells
