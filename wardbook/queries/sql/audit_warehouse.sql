-- How many rows of each stored table break each rule.
WITH weekly AS (
    SELECT
        id IS NOT NULL AS id_present,
        count(*) OVER (PARTITION BY id) = 1 AS id_unique,
        hospital_id IS NOT NULL AND collection_week IS NOT NULL AS required_present,
        count(*) OVER (PARTITION BY hospital_id, collection_week) = 1 AS key_unique,
        hospital_id IN (SELECT id FROM hospitals) AS hospital_exists,
        adult_beds >= 0 AS adult_beds_min,
        adult_bed_occupied >= 0 AS adult_bed_occupied_min,
        pediatric_beds >= 0 AS pediatric_beds_min,
        pediatric_bed_occupied >= 0 AS pediatric_bed_occupied_min,
        icu_beds >= 0 AS icu_beds_min,
        icu_bed_occupied >= 0 AS icu_bed_occupied_min,
        beds_covid >= 0 AS beds_covid_min,
        icu_covid >= 0 AS icu_covid_min,
        adult_bed_occupied <= adult_beds AS adult_bed_occupied_max,
        pediatric_bed_occupied <= pediatric_beds AS pediatric_bed_occupied_max,
        icu_bed_occupied <= icu_beds AS icu_bed_occupied_max,
        icu_covid <= icu_bed_occupied AS icu_covid_max,
        beds_covid <= adult_bed_occupied + pediatric_bed_occupied AS beds_covid_max
    FROM weekly_beds
), ratings AS (
    SELECT
        id IS NOT NULL AS id_present,
        count(*) OVER (PARTITION BY id) = 1 AS id_unique,
        hospital_id IS NOT NULL AND rating_date IS NOT NULL AND quality_score IS NOT NULL AS required_present,
        count(*) OVER (PARTITION BY hospital_id, rating_date) = 1 AS key_unique,
        hospital_id IN (SELECT id FROM hospitals) AS hospital_exists
    FROM quality_ratings
), places AS (
    SELECT id IS NOT NULL AS id_present, count(*) OVER (PARTITION BY id) = 1 AS id_unique FROM hospitals
)
SELECT
    table_name, rule, count(*) AS rows_checked,
    count(*) FILTER (NOT holds) AS violations, count(*) FILTER (holds IS NULL) AS undecided
FROM (
    SELECT 'weekly_beds' AS table_name, * FROM weekly UNPIVOT INCLUDE NULLS (holds FOR rule IN (COLUMNS(*)))
    UNION ALL SELECT 'quality_ratings', * FROM ratings UNPIVOT INCLUDE NULLS (holds FOR rule IN (COLUMNS(*)))
    UNION ALL SELECT 'hospitals', * FROM places UNPIVOT INCLUDE NULLS (holds FOR rule IN (COLUMNS(*)))
)
GROUP BY ALL
