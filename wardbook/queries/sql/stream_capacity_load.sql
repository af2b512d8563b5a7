-- The weekly rows that the capacity files add, each with its file.
SELECT
    hospital_id, collection_week, file_id,
    adult_beds, adult_bed_occupied, pediatric_beds, pediatric_bed_occupied,
    icu_beds, icu_bed_occupied, beds_covid, icu_covid
FROM {{inserted_capacity_rows}}
