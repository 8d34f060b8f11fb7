-- DuckDB dialect; trips, zones and zone_weights are views.
-- Trips from each zone to each zone, with their share of the trips starting in the first.
WITH rides AS (
  SELECT row_number() OVER () AS ride, start_lat, start_lon, end_lat, end_lon FROM trips
  WHERE isfinite(start_lat) AND isfinite(start_lon) AND isfinite(end_lat) AND isfinite(end_lon)
), zone_rows AS (
  SELECT DISTINCT zone_id, min_lat, max_lat, min_lon, max_lon FROM zones
  WHERE NOT isnan(min_lat) AND NOT isnan(max_lat) AND NOT isnan(min_lon) AND NOT isnan(max_lon)
), starts AS (
  SELECT DISTINCT ride, zone_id FROM rides JOIN zone_rows
    ON start_lat BETWEEN min_lat AND max_lat AND start_lon BETWEEN min_lon AND max_lon
), ends AS (
  SELECT DISTINCT ride, zone_id FROM rides JOIN zone_rows
    ON end_lat BETWEEN min_lat AND max_lat AND end_lon BETWEEN min_lon AND max_lon
), totals AS (
  SELECT zone_id, count(*) AS started FROM starts GROUP BY ALL
)
SELECT s.zone_id AS from_zone_id, e.zone_id AS to_zone_id, count(*) AS trips, count(*) / any_value(t.started) AS share
FROM starts s JOIN ends e USING (ride) JOIN totals t ON t.zone_id = s.zone_id GROUP BY ALL
