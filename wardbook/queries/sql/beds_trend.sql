-- Adult capacity and COVID beds per week up to 2022-12-02, with the ranges of the chart's axes.
WITH trend AS (
    SELECT collection_week, sum(adult_beds)::DOUBLE AS total_beds, sum(beds_covid)::DOUBLE AS covid_beds
    FROM weekly_beds
    WHERE adult_beds + beds_covid IS NOT NULL AND collection_week <= DATE '2022-12-02'
    GROUP BY ALL
)
SELECT
    *,
    (SELECT min(total_beds) - 5000 FROM trend) AS total_axis_low,
    (SELECT max(total_beds) + 5000 FROM trend) AS total_axis_high,
    (SELECT min(covid_beds) - 1000 FROM trend) AS covid_axis_low,
    (SELECT max(covid_beds) + 500 FROM trend) AS covid_axis_high
FROM trend
