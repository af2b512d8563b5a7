-- The emergency hospitals that each one reaches in steps of at most 20 km.
WITH RECURSIVE links AS (
    SELECT id, other_id FROM {{hospital_distances}} WHERE emergency_service AND other_service AND km <= 20
), reach AS (
    FROM links
    UNION
    SELECT reach.id, links.other_id FROM reach JOIN links ON links.id = reach.other_id
)
SELECT id AS hospital_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id
