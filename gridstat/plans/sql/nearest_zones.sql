WITH points AS (
    SELECT trip_id, start_lat AS lat, start_lon AS lon FROM trips
    WHERE start_lat BETWEEN -90 AND 90 AND start_lon BETWEEN -180 AND 180
), usable AS (
    SELECT DISTINCT zone_id, min_lat, max_lat, min_lon, max_lon FROM zones
    WHERE min_lat <= max_lat AND min_lon <= max_lon AND NOT isnan(max_lat) AND NOT isnan(max_lon)
), missed AS (
    SELECT * FROM points p
    WHERE NOT EXISTS (SELECT 1 FROM usable WHERE p.lat BETWEEN min_lat AND max_lat AND p.lon BETWEEN min_lon AND max_lon)
), places AS (
    SELECT DISTINCT lat, lon FROM missed
), near AS (
    SELECT p.lat, p.lon, zone_id, greatest(min_lat, least(max_lat, p.lat)) AS y, greatest(min_lon, least(max_lon, p.lon)) AS x
    FROM places p CROSS JOIN usable
), far AS (
    SELECT lat, lon, zone_id, round(2 * 6371 * asin(least(1, sqrt(
        sin(radians(y - lat) / 2) ** 2 + cos(radians(lat)) * cos(radians(y)) * sin(radians(x - lon) / 2) ** 2))), 6) AS km
    FROM near
), best AS (
    SELECT lat, lon, min(km) AS km, arg_min(zone_id, (km, zone_id)) AS zone_id FROM far GROUP BY lat, lon
)
SELECT m.trip_id, b.zone_id, b.km AS distance_km FROM missed m LEFT JOIN best b ON m.lat = b.lat AND m.lon = b.lon
