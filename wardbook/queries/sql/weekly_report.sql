-- Every figure of every dashboard section for the week 2022-12-02.
WITH sections AS (
    SELECT 'records_per_week' AS section, collection_week,
        ['hospital_records', 'prev_week_records', 'diff', 'percent_change'] AS metrics,
        [hospital_records, prev_week_records, diff, percent_change]::DOUBLE[] AS figures
    FROM {{records_per_week}}
    UNION ALL BY NAME
    SELECT 'bed_summary' AS section, collection_week,
        ['adult_beds', 'pediatric_beds', 'beds_used', 'beds_covid'] AS metrics,
        [adult_beds, pediatric_beds, beds_used, beds_covid] AS figures
    FROM {{bed_summary}}
    UNION ALL BY NAME
    SELECT 'occupancy_by_rating' AS section, quality_score, ['bed_fraction'] AS metrics, [bed_fraction] AS figures
    FROM {{occupancy_by_rating}}
    UNION ALL BY NAME
    SELECT 'beds_trend' AS section, collection_week,
        ['total_beds', 'covid_beds'] AS metrics, [total_beds, covid_beds] AS figures
    FROM {{beds_trend}}
    UNION ALL BY NAME
    SELECT 'covid_by_rating' AS section, collection_week, quality_score,
        ['beds_covid', 'icu_covid', 'icu_fraction'] AS metrics, [beds_covid, icu_covid, icu_fraction] AS figures
    FROM {{covid_by_rating}}
    UNION ALL BY NAME
    SELECT 'covid_totals' AS section, collection_week,
        ['total_beds_covid', 'total_icu_covid'] AS metrics, [sum(beds_covid), sum(icu_covid)] AS figures
    FROM {{covid_by_rating}}
    GROUP BY collection_week
    UNION ALL BY NAME
    SELECT 'covid_by_state' AS section, state, ['covid_beds'] AS metrics, [covid_beds] AS figures
    FROM {{covid_by_state}}
)
SELECT
    section, coalesce(collection_week, DATE '2022-12-02') AS collection_week, quality_score, state,
    unnest(metrics) AS metric, unnest(figures) AS metric_value
FROM sections
