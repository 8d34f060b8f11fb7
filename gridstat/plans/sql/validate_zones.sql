-- DuckDB dialect; trips, zones and zone_weights are views.
-- Each zone id with each problem found in its rows.
WITH rows AS (
  SELECT zone_id, 'null_bounds' AS problem FROM zones
  WHERE min_lat IS NULL OR max_lat IS NULL OR min_lon IS NULL OR max_lon IS NULL
  UNION ALL
  SELECT zone_id, 'inverted_bounds' FROM zones WHERE min_lat > max_lat OR min_lon > max_lon
  UNION ALL
  SELECT zone_id, 'bad_area' FROM zones WHERE area IS NULL OR area <= 0
  UNION ALL
  SELECT zone_id, 'null_name' FROM zones WHERE zone_name IS NULL
  UNION ALL
  SELECT zone_id, 'repeated_row' FROM zones
  GROUP BY zone_id, zone_name, min_lat, max_lat, min_lon, max_lon, area HAVING count(*) > 1
  UNION ALL
  SELECT zone_id, 'reused_id'
  FROM (SELECT DISTINCT zone_id, zone_name, min_lat, max_lat, min_lon, max_lon, area FROM zones)
  GROUP BY zone_id HAVING count(*) > 1
)
SELECT DISTINCT zone_id, problem FROM rows
