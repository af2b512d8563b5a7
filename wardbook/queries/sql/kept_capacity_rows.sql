-- The row that each capacity file keeps for each hospital, and whether that file is accepted.
SELECT *, week AS collection_week, NOT bool_or(unreadable) OVER (PARTITION BY file_id) AS accepted
FROM (
    FROM {{capacity_rows}}
    WHERE hospital_id IS NOT NULL AND NOT week_missing
    QUALIFY row_number() OVER (PARTITION BY file_id, hospital_id ORDER BY row_id) = 1
)
