-- The weekly table after loading the capacity files. Beside stored ids that came from a counter,
-- a new id is a 1, the hospital and the week.
FROM weekly_beds
UNION ALL
SELECT
    ('1' || hospital_id || strftime(collection_week, '%Y%m%d'))::BIGINT, hospital_id, collection_week,
    adult_beds, adult_bed_occupied, pediatric_beds, pediatric_bed_occupied,
    icu_beds, icu_bed_occupied, beds_covid, icu_covid
FROM {{inserted_capacity_rows}}
