-- DuckDB dialect; trips, zones and zone_weights are views.
-- One row per distinct trips row with the number of identical copies.
SELECT trip_id, file_month, pickup_ts, start_lat, start_lon, total_amt, count(*) AS copies
FROM trips GROUP BY trip_id, vendor_id, medallion, pickup_ts, dropoff_ts, passenger_count, trip_distance, start_lat, start_lon, end_lat, end_lon, rate_code, store_and_forward, payment_type, fare_amt, surcharge, mta_tax, tip_amt, tolls_amt, total_amt, file_month
