-- The valid ids in the feeds that the hospital table lacks.
SELECT
    hospital_id, count(*) FILTER (is_capacity) AS capacity_rows, count(*) FILTER (NOT is_capacity) AS rating_rows,
    min(file_id) AS first_file_id, max(file_id) AS last_file_id
FROM (
    SELECT hospital_pk AS hospital_id, file_id, true AS is_capacity FROM capacity_feed
    UNION ALL
    SELECT facility_id, file_id, false FROM rating_feed
)
WHERE regexp_full_match(hospital_id, '[0-9]{6}') AND hospital_id NOT IN (SELECT id FROM hospitals)
GROUP BY hospital_id
