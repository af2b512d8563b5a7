-- The unreadable cells of both feeds, and whether a load keeps their row.
WITH capacity AS {{capacity_cells}},
rating AS {{rating_rows}},
found AS (
    SELECT 'capacity' AS feed, row_id, column_name, file_id, cell AS cell_text
    FROM {{measure_cells}} WHERE amount IS NULL AND NOT missing
    UNION ALL
    SELECT 'capacity', row_id, 'collection_week', file_id, week_text
    FROM capacity WHERE week IS NULL AND NOT week_missing
    UNION ALL
    SELECT 'capacity', row_id, 'geocoded_hospital_address', file_id, point_text FROM capacity WHERE point_overflows
    UNION ALL
    SELECT 'rating', row_id, 'emergency_services', file_id, emergency_services FROM rating WHERE bad_flag
    UNION ALL
    SELECT 'rating', row_id, 'hospital_overall_rating', file_id, hospital_overall_rating
    FROM rating WHERE quality_score IS NULL AND NOT unrated
), kept AS (
    SELECT 'capacity' AS feed, row_id FROM {{kept_capacity_rows}}
    UNION ALL
    SELECT 'rating', row_id FROM {{kept_rating_rows}}
)
SELECT found.*, kept.row_id IS NOT NULL AS rejects_file FROM found LEFT JOIN kept USING (feed, row_id)
