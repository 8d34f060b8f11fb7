-- DuckDB dialect; trips, zones and zone_weights are views.
-- Each pair of zones with each problem found in its weights.
WITH given AS (
  SELECT zone_id AS a, neighbor_zone_id AS b, CASE WHEN NOT isnan(weight) THEN weight END AS weight FROM zone_weights
), rows AS (
  SELECT a, b, 'self_link' AS problem FROM given WHERE a = b
  UNION ALL
  SELECT a, b, 'unknown_zone' FROM given
  WHERE a NOT IN (SELECT zone_id FROM zones) OR b NOT IN (SELECT zone_id FROM zones)
  UNION ALL
  SELECT a, b, 'null_weight' FROM given WHERE weight IS NULL
  UNION ALL
  SELECT a, b, 'zero_weight' FROM given WHERE weight = 0
  UNION ALL
  SELECT a, b, 'negative_weight' FROM given WHERE weight < 0
  UNION ALL
  SELECT a, b, 'repeated_row' FROM given GROUP BY a, b, weight HAVING count(*) > 1
  UNION ALL
  SELECT a, b, 'conflicting_weights' FROM given GROUP BY a, b
  HAVING count(DISTINCT weight) + max(CASE WHEN weight IS NULL THEN 1 ELSE 0 END) > 1
)
SELECT DISTINCT a AS zone_id, b AS neighbor_zone_id, problem FROM rows
