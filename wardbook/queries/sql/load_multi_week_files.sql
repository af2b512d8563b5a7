-- The weekly rows that the capacity files add if each keeps every week of a hospital.
WITH kept AS (
    SELECT *, week AS collection_week
    FROM {{capacity_rows}}
    WHERE hospital_id IS NOT NULL AND NOT week_missing
    QUALIFY row_number() OVER (PARTITION BY file_id, hospital_id, week ORDER BY row_id) = 1 OR week IS NULL
)
SELECT
    hospital_id, collection_week, file_id,
    adult_beds, adult_bed_occupied, pediatric_beds, pediatric_bed_occupied,
    icu_beds, icu_bed_occupied, beds_covid, icu_covid
FROM kept ANTI JOIN weekly_beds USING (hospital_id, collection_week)
WHERE file_id NOT IN (SELECT file_id FROM kept WHERE unreadable)
QUALIFY row_number() OVER (PARTITION BY hospital_id, collection_week ORDER BY file_id) = 1
