-- The weekly rows after a load in which the last file wins, and what became of each.
WITH latest AS (
    SELECT
        hospital_id, collection_week,
        adult_beds, adult_bed_occupied, pediatric_beds, pediatric_bed_occupied,
        icu_beds, icu_bed_occupied, beds_covid, icu_covid,
        file_id
    FROM {{kept_capacity_rows}}
    WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY hospital_id, collection_week ORDER BY file_id DESC) = 1
), different AS (
    SELECT * EXCLUDE (file_id) FROM latest EXCEPT SELECT * EXCLUDE (id) FROM weekly_beds
)
SELECT
    latest.*,
    CASE WHEN id IS NULL THEN 'inserted' WHEN different.hospital_id IS NULL THEN 'unchanged' ELSE 'updated' END
        AS outcome
FROM latest
LEFT JOIN weekly_beds USING (hospital_id, collection_week)
LEFT JOIN different USING (hospital_id, collection_week)
UNION ALL
SELECT * EXCLUDE (id), NULL, 'unchanged' FROM weekly_beds ANTI JOIN latest USING (hospital_id, collection_week)
