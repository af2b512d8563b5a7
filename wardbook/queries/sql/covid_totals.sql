-- Weekly COVID beds of the hospitals rated 3, 4 or 5.
SELECT collection_week, sum(beds_covid) AS total_beds_covid, sum(icu_covid) AS total_icu_covid
FROM {{covid_by_rating}}
WHERE quality_score IN (3, 4, 5)
GROUP BY ALL
