-- How many rows of each capacity file get each verdict.
SELECT *, row_count / sum(row_count) OVER (PARTITION BY file_id) AS file_share
FROM (
    SELECT
        file_id,
        CASE
            WHEN hospital_id IS NULL THEN 'bad_id' WHEN week_missing THEN 'missing_week'
            WHEN unreadable THEN 'unreadable' WHEN len(repairs) > 0 THEN 'needs_repair' ELSE 'clean'
        END AS verdict,
        count(*) AS row_count
    FROM {{capacity_rows}}
    GROUP BY ALL
)
