-- The nearest emergency service of each located hospital that has none.
SELECT id AS hospital_id, min(other_id) AS nearest_id, min(km) AS distance_km
FROM {{located_hospitals}} h LEFT JOIN (
    FROM {{hospital_distances}} WHERE other_service QUALIFY km <= min(km) OVER (PARTITION BY id) + 0.000001
) USING (id)
WHERE h.emergency_service IS NOT TRUE
GROUP BY id
