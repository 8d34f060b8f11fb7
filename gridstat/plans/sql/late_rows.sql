-- DuckDB dialect; trips, zones and zone_weights are views.
-- Rows delivered in a later month's file than their pickup month.
SELECT trip_id, pickup_ts, file_month,
       CAST(CAST(substr(file_month, 1, 4) AS INTEGER) * 12 + CAST(substr(file_month, 6, 2) AS INTEGER)
            - (year(pickup_ts) * 12 + month(pickup_ts)) AS INTEGER) AS months_late
FROM trips WHERE file_month > strftime(pickup_ts, '%Y-%m')
