-- The row that each rating file keeps for each hospital, and whether that file is accepted.
SELECT
    *,
    rating_date IS NOT NULL
        AND NOT bool_or(bad_flag OR (quality_score IS NULL AND NOT unrated)) OVER (PARTITION BY file_id) AS accepted
FROM (
    FROM {{rating_rows}}
    WHERE hospital_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, hospital_id ORDER BY row_id) = 1
)
