-- Each hospital's stored dates and the Fridays between them, with the last known figures.
WITH days AS (
    SELECT hospital_id, unnest(generate_series(min(collection_week), max(collection_week), INTERVAL 1 DAY))::DATE AS day
    FROM weekly_beds
    GROUP BY hospital_id
)
SELECT
    days.hospital_id, day AS collection_week, id IS NOT NULL AS reported,
    (day - max(w.collection_week) OVER so_far)::INTEGER AS days_since_report,
    arg_max(adult_beds, day) OVER so_far AS adult_beds,
    arg_max(adult_bed_occupied, day) OVER so_far AS adult_bed_occupied,
    arg_max(beds_covid, day) OVER so_far AS beds_covid
FROM days LEFT JOIN weekly_beds w ON w.hospital_id = days.hospital_id AND w.collection_week = day
WHERE id IS NOT NULL OR dayname(day) = 'Friday'
WINDOW so_far AS (PARTITION BY days.hospital_id ORDER BY day)
