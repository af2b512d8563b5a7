-- The columns of the three tables, which are empty once the warehouse is created anew.
WITH described AS (
    SELECT 'hospitals' AS table_name, *, row_number() OVER () AS ordinal FROM (DESCRIBE hospitals)
    UNION ALL SELECT 'weekly_beds', *, row_number() OVER () FROM (DESCRIBE weekly_beds)
    UNION ALL SELECT 'quality_ratings', *, row_number() OVER () FROM (DESCRIBE quality_ratings)
)
SELECT
    table_name, column_name, ordinal::INTEGER AS ordinal,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
    column_name IN ('id', 'hospital_id', 'collection_week', 'rating_date', 'quality_score') AS required,
    0::BIGINT AS table_rows
FROM described
