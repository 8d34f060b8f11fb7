WITH once AS (
    SELECT DISTINCT trip_id, medallion, pickup_ts, dropoff_ts, end_lat, end_lon FROM trips
), dropoffs AS (
    SELECT medallion, dropoff_ts, CAST(trunc(end_lat / 0.01) AS INTEGER) AS cell_lat, CAST(trunc(end_lon / 0.01) AS INTEGER) AS cell_lon
    FROM once
    WHERE isfinite(end_lat) AND isfinite(end_lon) AND dropoff_ts > pickup_ts
), pickups AS (
    SELECT DISTINCT medallion, pickup_ts FROM once
), waits AS (
    SELECT d.cell_lat, d.cell_lon, (epoch_us(p.pickup_ts) - epoch_us(d.dropoff_ts)) / 60e6 AS wait
    FROM dropoffs d ASOF LEFT JOIN pickups p ON d.medallion = p.medallion AND d.dropoff_ts <= p.pickup_ts
)
SELECT cell_lat, cell_lon, count(*) AS dropoffs, count(wait) AS waits, median(wait) AS median_wait
FROM waits
GROUP BY cell_lat, cell_lon
HAVING count(*) >= 10
