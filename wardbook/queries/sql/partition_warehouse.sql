-- The row count and the range of derived ids for each date of each fact table.
WITH facts AS (
    SELECT 'weekly_beds' AS table_name, hospital_id, collection_week AS fact_date FROM weekly_beds
    UNION ALL
    SELECT 'quality_ratings', hospital_id, rating_date FROM quality_ratings
)
SELECT
    table_name, fact_date, count(*) AS row_count,
    (min(hospital_id) || strftime(fact_date, '%Y%m%d'))::BIGINT AS min_id,
    (max(hospital_id) || strftime(fact_date, '%Y%m%d'))::BIGINT AS max_id
FROM facts
WHERE regexp_full_match(hospital_id, '[0-9]{6}')
GROUP BY table_name, fact_date
UNION ALL
SELECT 'hospitals', NULL, count(*), NULL, NULL FROM hospitals
