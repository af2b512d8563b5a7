-- Every hospital after a load of both feeds, and every fact that the load adds.
SELECT 'hospitals' AS table_name, id AS hospital_id, NULL::DATE AS fact_date, * EXCLUDE (id)
FROM {{stream_hospital_upserts}}
UNION ALL BY NAME
SELECT
    'weekly_beds' AS table_name, hospital_id, collection_week AS fact_date, adult_beds, adult_bed_occupied,
    pediatric_beds, pediatric_bed_occupied, icu_beds, icu_bed_occupied, beds_covid, icu_covid
FROM {{inserted_capacity_rows}}
UNION ALL BY NAME
SELECT 'quality_ratings' AS table_name, hospital_id, rating_date AS fact_date, quality_score
FROM {{inserted_rating_rows}}
