-- COVID beds per week and stored state, from each hospital's first row for the week in any file.
SELECT week AS collection_week, h.state, count(*) AS hospital_count, sum(beds_covid)::DOUBLE AS covid_beds
FROM (
    FROM {{capacity_rows}} WHERE week IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hospital_id, week ORDER BY file_id, row_id) = 1
)
JOIN hospitals h ON id = hospital_id
GROUP BY ALL
