-- DuckDB dialect; trips, zones and zone_weights are views.
-- Ordered pairs of retained cells within one index of each other, with weight 1.
WITH cells AS (
  SELECT CAST(trunc(start_lat / 1e-2) AS INTEGER) AS cell_lat,
         CAST(trunc(start_lon / 1e-2) AS INTEGER) AS cell_lon
  FROM trips
  WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon)
  GROUP BY ALL HAVING count(*) >= 10
)
SELECT a.cell_lat AS src_lat, a.cell_lon AS src_lon, b.cell_lat AS dst_lat, b.cell_lon AS dst_lon, 1.0::DOUBLE AS w
FROM cells a JOIN cells b
  ON abs(b.cell_lat - a.cell_lat) <= 1 AND abs(b.cell_lon - a.cell_lon) <= 1
