-- Per state, the hospitals that have what each report of 2022-12-02 needs.
WITH that_week AS (FROM weekly_beds WHERE collection_week = DATE '2022-12-02'),
earlier AS (SELECT hospital_id FROM quality_ratings WHERE rating_date < DATE '2022-12-02')
SELECT
    state,
    count(*) AS hospital_count,
    count(*) FILTER (h.id NOT IN (SELECT hospital_id FROM weekly_beds)) AS never_reported,
    count(*) FILTER (h.id IN (SELECT hospital_id FROM that_week)) AS reporting,
    count(*) FILTER (h.id IN (SELECT hospital_id FROM that_week WHERE beds_covid IS NOT NULL)) AS with_covid_beds,
    count(*) FILTER (h.id IN (FROM earlier)) AS rated,
    count(*) FILTER (
        h.id IN (FROM earlier)
        AND h.id IN (SELECT hospital_id FROM that_week WHERE adult_beds + adult_bed_occupied IS NOT NULL)
    ) AS in_occupancy_report,
    count(latitude + longitude) AS on_map
FROM hospitals h
GROUP BY state
