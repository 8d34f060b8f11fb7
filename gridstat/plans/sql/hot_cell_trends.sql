-- DuckDB dialect; trips, zones and zone_weights are views.
-- Mann-Kendall test on the monthly 3x3 G* of every cell with at least 10 valid pickups.
WITH points AS (
  SELECT strftime(pickup_ts, '%Y-%m') AS pickup_month,
         CAST(trunc(start_lat / 1e-2) AS INTEGER) AS cell_lat, CAST(trunc(start_lon / 1e-2) AS INTEGER) AS cell_lon
  FROM trips WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon)
), cells AS (
  SELECT cell_lat, cell_lon FROM points GROUP BY ALL HAVING count(*) >= 10
), months AS (
  SELECT DISTINCT pickup_month FROM points
), monthly AS (
  SELECT pickup_month, cell_lat, cell_lon, count(*) AS cnt FROM points GROUP BY ALL
), series AS (
  SELECT d.pickup_month, c.cell_lat, c.cell_lon, coalesce(p.cnt, 0) AS cnt
  FROM cells c CROSS JOIN months d LEFT JOIN monthly p USING (pickup_month, cell_lat, cell_lon)
), hood AS (
  SELECT a.pickup_month, a.cell_lat, a.cell_lon, CAST(count(*) AS DOUBLE) AS w, CAST(sum(b.cnt) AS DOUBLE) AS l
  FROM series a JOIN series b ON a.pickup_month = b.pickup_month
    AND b.cell_lat BETWEEN a.cell_lat - 1 AND a.cell_lat + 1 AND b.cell_lon BETWEEN a.cell_lon - 1 AND a.cell_lon + 1
  GROUP BY ALL
), moments AS (
  SELECT pickup_month, CAST(count(*) AS DOUBLE) AS n, avg(cnt) AS mean, stddev_pop(cnt) AS sd FROM series GROUP BY ALL
), scored AS (
  SELECT pickup_month, cell_lat, cell_lon,
         round(CASE WHEN n >= 2 AND sd > 0 AND (n * w - w * w) / (n - 1) > 0
                    THEN (l - mean * w) / (sd * sqrt((n * w - w * w) / (n - 1))) ELSE 0.0 END, 6) AS g
  FROM hood JOIN moments USING (pickup_month)
), pairs AS (
  SELECT a.cell_lat, a.cell_lon, sum(sign(b.g - a.g)) AS s
  FROM scored a JOIN scored b ON a.cell_lat = b.cell_lat AND a.cell_lon = b.cell_lon AND a.pickup_month < b.pickup_month
  GROUP BY ALL
), tied AS (
  SELECT cell_lat, cell_lon, g, count(*) AS t, count_if(g > 1.96) AS hot FROM scored GROUP BY ALL
), variances AS (
  SELECT cell_lat, cell_lon, sum(hot) AS hot_months,
         (sum(t) * (sum(t) - 1) * (2 * sum(t) + 5) - sum(t * (t - 1) * (2 * t + 5))) / 18.0 AS v
  FROM tied GROUP BY ALL
), tested AS (
  SELECT cell_lat, cell_lon, hot_months,
         CASE WHEN v > 0 THEN (coalesce(s, 0) - sign(coalesce(s, 0))) / sqrt(v) ELSE 0.0 END AS trend_z
  FROM variances LEFT JOIN pairs USING (cell_lat, cell_lon)
)
SELECT cell_lat, cell_lon, CAST(hot_months AS BIGINT) AS hot_months, CAST(trend_z AS DOUBLE) AS trend_z,
       CASE WHEN trend_z > 1.96 THEN 'rising' WHEN trend_z < -1.96 THEN 'falling' ELSE 'steady' END AS trend
FROM tested
