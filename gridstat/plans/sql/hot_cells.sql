-- Top 50 cells by 3x3 Getis-Ord G* (self included, population moments over
-- cells with at least 10 points), written as a plain self-join so that it is
-- independent of the Spark design. DuckDB dialect; tables are views.
WITH points AS (
  SELECT start_lat, start_lon FROM trips
  WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL
    AND isfinite(start_lat) AND isfinite(start_lon)
), cells AS (
  SELECT CAST(trunc(start_lat / 1e-2) AS INTEGER) AS cell_lat,
         CAST(trunc(start_lon / 1e-2) AS INTEGER) AS cell_lon,
         count(*) AS cnt
  FROM points GROUP BY 1, 2 HAVING count(*) >= 10
), hood AS (
  SELECT a.cell_lat, a.cell_lon, a.cnt,
         CAST(count(*) AS DOUBLE) AS w, CAST(sum(b.cnt) AS DOUBLE) AS l
  FROM cells a JOIN cells b
    ON b.cell_lat BETWEEN a.cell_lat - 1 AND a.cell_lat + 1
   AND b.cell_lon BETWEEN a.cell_lon - 1 AND a.cell_lon + 1
  GROUP BY a.cell_lat, a.cell_lon, a.cnt
), moments AS (
  SELECT CAST(count(*) AS DOUBLE) AS n, avg(cnt) AS mean, stddev_pop(cnt) AS sd FROM cells
), scored AS (
  SELECT cell_lat, cell_lon, CAST(cnt AS BIGINT) AS count,
         CASE WHEN n >= 2 AND sd > 0 AND (n * w - w * w) / (n - 1) > 0
              THEN (l - mean * w) / (sd * sqrt((n * w - w * w) / (n - 1)))
              ELSE 0.0 END AS g_score
  FROM hood, moments
)
SELECT cell_lat, cell_lon, count, g_score,
       CAST(row_number() OVER (ORDER BY round(g_score, 6) DESC, cell_lat, cell_lon) AS INTEGER) AS rank
FROM scored
QUALIFY rank <= 50
