-- The rules that each unrepaired feed row breaks as a fact, and the write that stores it.
WITH amounts AS (
    SELECT row_id, map(list(measure), list(amount)) AS m FROM {{measure_cells}} GROUP BY row_id
), offers AS (
    SELECT
        'weekly_beds' AS table_name, row_id,
        CASE WHEN hospital_pk NOT IN {{missing_tokens}} THEN hospital_pk END AS hospital_id,
        week AS fact_date, true AS has_score,
        [name || '_min' FOR name IN map_keys(m) IF m[name] < 0] || [
            CASE WHEN m['adult_bed_occupied'] > m['adult_beds'] THEN 'adult_bed_occupied_max' END,
            CASE WHEN m['pediatric_bed_occupied'] > m['pediatric_beds'] THEN 'pediatric_bed_occupied_max' END,
            CASE WHEN m['icu_bed_occupied'] > m['icu_beds'] THEN 'icu_bed_occupied_max' END,
            CASE WHEN m['icu_covid'] > m['icu_bed_occupied'] THEN 'icu_covid_max' END,
            CASE WHEN m['beds_covid'] > m['adult_bed_occupied']::DECIMAL(19, 6) + m['pediatric_bed_occupied']
                THEN 'beds_covid_max' END
        ] AS bounds
    FROM {{capacity_cells}} JOIN amounts USING (row_id)
    UNION ALL
    SELECT
        'quality_ratings', row_id, CASE WHEN facility_id NOT IN {{missing_tokens}} THEN facility_id END,
        rating_date, quality_score IS NOT NULL, []
    FROM {{rating_rows}}
), stored AS (
    SELECT 'weekly_beds' AS table_name, hospital_id, collection_week AS fact_date, true AS is_stored FROM weekly_beds
    UNION SELECT 'quality_ratings', hospital_id, rating_date, true FROM quality_ratings
), judged AS (
    SELECT table_name, row_id, hospital_id, fact_date, list_sort(list_distinct(bounds || [
        CASE WHEN hospital_id IS NULL OR fact_date IS NULL OR NOT has_score THEN 'required_present' END,
        CASE WHEN hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT id FROM hospitals) THEN 'hospital_exists' END,
        CASE WHEN hospital_id IS NOT NULL AND fact_date IS NOT NULL
            AND (is_stored OR count(*) OVER (PARTITION BY table_name, hospital_id, fact_date) > 1) THEN 'key_unique' END
    ])) AS broken_rules
    FROM offers LEFT JOIN stored USING (table_name, hospital_id, fact_date)
)
SELECT *, CASE WHEN len(broken_rules) = 0 THEN 1 + (max(len(broken_rules)) OVER () > 0)::INTEGER END AS written_by
FROM judged
