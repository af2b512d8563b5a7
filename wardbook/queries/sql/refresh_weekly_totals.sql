-- The weekly totals after loading the capacity files, and how each week changed.
SELECT
    collection_week,
    count(*) AS hospital_records,
    count(file_id) AS added_records,
    CASE count(file_id) WHEN count(*) THEN 'new' WHEN 0 THEN 'unchanged' ELSE 'restated' END AS status,
    sum(adult_beds)::DOUBLE AS adult_beds,
    sum(pediatric_beds)::DOUBLE AS pediatric_beds,
    (sum(adult_bed_occupied) + sum(pediatric_bed_occupied))::DOUBLE AS beds_used,
    (sum(beds_covid) + sum(icu_covid))::DOUBLE AS beds_covid
FROM (FROM weekly_beds UNION ALL BY NAME FROM {{stream_capacity_load}})
GROUP BY collection_week
