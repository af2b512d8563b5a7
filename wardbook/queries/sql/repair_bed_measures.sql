-- Every capacity row's measures after the repairs, and the repairs that changed it.
WITH given AS (
    SELECT
        row_id,
        max(amount) FILTER (amount >= 0 AND measure = 'adult_beds') AS adult,
        max(amount) FILTER (amount >= 0 AND measure = 'adult_bed_occupied') AS adult_used,
        max(amount) FILTER (amount >= 0 AND measure = 'pediatric_beds') AS child,
        max(amount) FILTER (amount >= 0 AND measure = 'pediatric_bed_occupied') AS child_used,
        max(amount) FILTER (amount >= 0 AND measure = 'icu_beds') AS icu,
        max(amount) FILTER (amount >= 0 AND measure = 'icu_bed_occupied') AS icu_used,
        max(amount) FILTER (amount >= 0 AND measure = 'beds_covid') AS covid,
        max(amount) FILTER (amount >= 0 AND measure = 'icu_covid') AS covid_in_icu,
        min(amount) < 0 AS negative
    FROM {{measure_cells}}
    GROUP BY row_id
), judged AS (
    SELECT
        *,
        (adult_used > adult) IS TRUE AS adult_over,
        (child_used > child) IS TRUE AS pediatric_over,
        (icu_used > icu) IS TRUE AS icu_over,
        NOT icu_over AND (covid_in_icu > icu_used) IS TRUE AS icu_covid_over,
        covid IS NOT NULL AND (adult_over OR pediatric_over OR (covid <= adult_used + child_used) IS NOT TRUE)
            AS covid_unproven
    FROM given
)
SELECT
    row_id,
    if(adult_over, NULL, adult) AS adult_beds,
    if(adult_over, NULL, adult_used) AS adult_bed_occupied,
    if(pediatric_over, NULL, child) AS pediatric_beds,
    if(pediatric_over, NULL, child_used) AS pediatric_bed_occupied,
    if(icu_over, NULL, icu) AS icu_beds,
    if(icu_over OR icu_covid_over, NULL, icu_used) AS icu_bed_occupied,
    if(covid_unproven, NULL, covid) AS beds_covid,
    if(icu_covid_over, NULL, covid_in_icu) AS icu_covid,
    list_where(
        ['negative', 'adult_over', 'pediatric_over', 'icu_over', 'icu_covid_over', 'covid_unproven'],
        [negative IS TRUE, adult_over, pediatric_over, icu_over, icu_covid_over, covid_unproven]
    ) AS repairs
FROM judged
