-- DuckDB dialect; trips, zones and zone_weights are views.
-- Daily valid pickups of each cell holding at least 10 valid pickups over the whole table.
WITH points AS (
  SELECT CAST(pickup_ts AS DATE) AS pickup_date, CAST(trunc(start_lat / 1e-2) AS INTEGER) AS cell_lat,
         CAST(trunc(start_lon / 1e-2) AS INTEGER) AS cell_lon
  FROM trips WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon)
), kept AS (
  SELECT cell_lat, cell_lon FROM points GROUP BY ALL HAVING count(*) >= 10
)
SELECT p.cell_lat, p.cell_lon, p.pickup_date, count(*) AS count
FROM points p SEMI JOIN kept k ON p.cell_lat = k.cell_lat AND p.cell_lon = k.cell_lon
GROUP BY ALL
