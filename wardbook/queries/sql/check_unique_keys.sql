-- The hospital dates that are claimed twice, or claimed although stored.
WITH claims AS (
    SELECT 'weekly_beds' AS table_name, hospital_id, week AS key_date, file_id FROM {{capacity_cells}}
    UNION ALL
    SELECT 'quality_ratings', hospital_id, rating_date, file_id FROM {{rating_rows}}
), held AS (
    SELECT 'weekly_beds' AS table_name, hospital_id, collection_week AS key_date, true AS found FROM weekly_beds
    UNION
    SELECT 'quality_ratings', hospital_id, rating_date, true FROM quality_ratings
)
SELECT
    table_name, hospital_id, key_date, count(*) AS feed_rows, count(DISTINCT file_id) AS files,
    min(file_id) AS first_file_id, count(found) > 0 AS is_stored
FROM claims LEFT JOIN held USING (table_name, hospital_id, key_date)
WHERE hospital_id IS NOT NULL AND key_date IS NOT NULL
GROUP BY table_name, hospital_id, key_date
HAVING feed_rows > 1 OR is_stored
