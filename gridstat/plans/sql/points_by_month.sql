-- DuckDB dialect; trips, zones and zone_weights are views.
-- Valid pickups landed per delivering month.
SELECT file_month, count(*) AS points FROM trips
WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon)
GROUP BY file_month
