WITH finest AS (
    SELECT CAST(floor(start_lat / 0.0025) AS INTEGER) AS y, CAST(floor(start_lon / 0.0025) AS INTEGER) AS x
    FROM trips
    WHERE isfinite(start_lat) AND isfinite(start_lon)
), squares AS (
    SELECT level, CAST(floor(y / (2 ** (5 - level))) AS INTEGER) AS cell_lat,
           CAST(floor(x / (2 ** (5 - level))) AS INTEGER) AS cell_lon, count(*) AS count
    FROM finest, (SELECT CAST(range AS INTEGER) AS level FROM range(6))
    GROUP BY ALL
), judged AS (
    SELECT *, level < 5 AND count > 40 AND count * 1000 > (SELECT count(*) FROM finest) AS is_split
    FROM squares
), leaves AS (
    SELECT a.level, a.cell_lat, a.cell_lon, a.count, a.count / (4.0 ** (3 - a.level)) AS density,
           a.cell_lat * 2 ** (5 - a.level) AS south, a.cell_lon * 2 ** (5 - a.level) AS west, 2 ** (5 - a.level) AS side
    FROM judged a
    LEFT JOIN judged up ON up.level = a.level - 1 AND up.cell_lat = floor(a.cell_lat / 2.0) AND up.cell_lon = floor(a.cell_lon / 2.0)
    WHERE NOT a.is_split AND (a.level = 0 OR up.is_split)
), retained AS (
    SELECT * FROM leaves WHERE count >= 10
), m AS (
    SELECT CAST(count(*) AS DOUBLE) AS n, avg(density) AS mean, stddev_pop(density) AS std FROM retained
), hood AS (
    SELECT a.level, a.cell_lat, a.cell_lon, sum(b.density) AS l, CAST(count(*) AS DOUBLE) AS w
    FROM retained a
    JOIN retained b ON b.south <= a.south + a.side AND a.south <= b.south + b.side
                   AND b.west <= a.west + a.side AND a.west <= b.west + b.side
    GROUP BY ALL
)
SELECT v.level, v.cell_lat, v.cell_lon, v.count, v.density,
       CASE WHEN h.w IS NULL THEN NULL
            WHEN n < 2 OR std = 0 OR n * w - w * w <= 0 THEN 0.0
            ELSE (l - mean * w) / (std * sqrt((n * w - w * w) / (n - 1))) END AS g_score
FROM leaves v
LEFT JOIN hood h ON h.level = v.level AND h.cell_lat = v.cell_lat AND h.cell_lon = v.cell_lon
CROSS JOIN m
