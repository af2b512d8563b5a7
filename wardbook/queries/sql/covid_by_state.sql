-- Each state's COVID beds in the week 2022-12-02.
SELECT state, beds_covid AS covid_beds
FROM {{capacity_rollup}}
WHERE area_level = 'state' AND collection_week = DATE '2022-12-02'
