-- By brute force, for checking small tables: the haversine kilometers between located hospitals.
SELECT
    a.id, b.id AS other_id, a.emergency_service, b.emergency_service AS other_service,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) AS km
FROM {{located_hospitals}} a, {{located_hospitals}} b
