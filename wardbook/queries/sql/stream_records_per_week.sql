-- The capacity rows and distinct hospitals received for each week.
SELECT *, hospital_records - lag(hospital_records) OVER (ORDER BY collection_week) AS diff
FROM (
    SELECT week AS collection_week, count(*) AS rows_received, count(DISTINCT hospital_id) AS hospital_records
    FROM {{capacity_cells}}
    WHERE hospital_id IS NOT NULL AND week IS NOT NULL
    GROUP BY week
)
