-- DuckDB dialect; trips, zones and zone_weights are views.
-- Trips rows failing each of the seven data checks.
WITH t AS (
  SELECT *,
    start_lat IS NOT NULL AND start_lon IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon) AS fin
  FROM trips
), repeats AS (
  SELECT CAST(coalesce(sum(k - 1), 0) AS BIGINT) AS n FROM (SELECT count(*) AS k FROM trips GROUP BY trip_id, vendor_id, medallion, pickup_ts, dropoff_ts, passenger_count, trip_distance, start_lat, start_lon, end_lat, end_lon, rate_code, store_and_forward, payment_type, fare_amt, surcharge, mta_tax, tip_amt, tolls_amt, total_amt, file_month)
)
SELECT 'null_position' AS "check", count(*) FILTER (WHERE start_lat IS NULL OR start_lon IS NULL) AS rows FROM t
UNION ALL
SELECT 'non_finite_position', count(*) FILTER (WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND NOT fin) FROM t
UNION ALL
SELECT 'zero_position', count(*) FILTER (WHERE fin AND start_lat = 0 AND start_lon = 0) FROM t
UNION ALL
SELECT 'out_of_range', count(*) FILTER (WHERE fin AND NOT (start_lat = 0 AND start_lon = 0)
                                       AND (abs(start_lat) > 90 OR abs(start_lon) > 180)) FROM t
UNION ALL
SELECT 'repeated_row', n FROM repeats
UNION ALL
SELECT 'late_row', count(*) FILTER (WHERE file_month > strftime(pickup_ts, '%Y-%m')) FROM t
UNION ALL
SELECT 'dropoff_before_pickup', count(*) FILTER (WHERE dropoff_ts < pickup_ts) FROM t
