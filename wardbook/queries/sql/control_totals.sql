-- Counts and one exact sum for the hospital table and for each date of each fact table.
SELECT
    'hospitals' AS table_name, NULL::DATE AS fact_date, count(*) AS row_count, count(DISTINCT id) AS hospital_count,
    sum(latitude)::DECIMAL(38, 6) AS control_total
FROM hospitals
UNION ALL
SELECT 'weekly_beds', collection_week, count(*), count(DISTINCT hospital_id), sum(adult_beds)
FROM weekly_beds GROUP BY collection_week
UNION ALL
SELECT 'quality_ratings', rating_date, count(*), count(DISTINCT hospital_id), sum(quality_score)::DECIMAL(38, 6)
FROM quality_ratings GROUP BY rating_date
