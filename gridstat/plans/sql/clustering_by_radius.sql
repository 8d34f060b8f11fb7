WITH counts AS (
    SELECT CAST(trunc(start_lat / 0.01) AS INTEGER) AS y, CAST(trunc(start_lon / 0.01) AS INTEGER) AS x, count(*) AS count
    FROM trips
    WHERE isfinite(start_lat) AND isfinite(start_lon)
    GROUP BY ALL
    HAVING count(*) >= 10
), cells AS (
    SELECT y, x, count - avg(count) OVER () AS d FROM counts
), m AS (
    SELECT CAST(count(*) AS DOUBLE) AS n, sum(d * d) AS t FROM cells
), near AS (
    SELECT a.y, a.x, r.radius, count(b.y) AS k, sum(a.d * b.d) AS s
    FROM cells a
    CROSS JOIN (SELECT CAST(range AS INTEGER) AS radius FROM range(1, 11)) r
    JOIN cells b ON abs(a.y - b.y) <= r.radius AND abs(a.x - b.x) <= r.radius AND (a.y <> b.y OR a.x <> b.x)
    GROUP BY ALL
), sums AS (
    SELECT radius, sum(k) AS p, sum(k * k) AS kk, sum(s) AS s FROM near GROUP BY radius
), scored AS (
    SELECT r.range AS radius, coalesce(p, 0) AS pairs,
           CASE WHEN p > 0 AND t > 0 THEN n * s / (p * t) END AS morans_i,
           (2 * n * n * p - 4 * n * kk + 3.0 * p * p) / ((n * n - 1) * p * p) - 1 / ((n - 1) * (n - 1)) AS v, n
    FROM range(1, 11) r LEFT JOIN sums ON sums.radius = r.range CROSS JOIN m
), z AS (
    SELECT *, CASE WHEN v > 1e-12 THEN (morans_i + 1 / (n - 1)) / sqrt(v) END AS z_score FROM scored
)
SELECT CAST(radius AS INTEGER) AS radius, CAST(pairs AS BIGINT) AS pairs, morans_i, z_score,
       z_score IS NOT NULL AND row_number() OVER (ORDER BY round(z_score, 6) DESC NULLS LAST, radius) = 1 AS is_best
FROM z
