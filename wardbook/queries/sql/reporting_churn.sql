-- The hospitals that started, carried on, returned and dropped out in each week.
WITH weeks AS (
    SELECT collection_week, list(DISTINCT hospital_id) AS present FROM weekly_beds GROUP BY ALL
), starts AS (
    SELECT min(collection_week) AS first_week FROM weekly_beds GROUP BY hospital_id
), compared AS (
    SELECT
        *,
        coalesce(lag(present) OVER (ORDER BY collection_week), []) AS previous,
        (SELECT count(*) FROM starts WHERE first_week = collection_week) AS first_time
    FROM weeks
)
SELECT
    collection_week, len(present) AS hospital_records, first_time,
    len(list_intersect(present, previous)) AS continued,
    hospital_records - first_time - continued AS returned,
    len(previous) - continued AS dropped
FROM compared
