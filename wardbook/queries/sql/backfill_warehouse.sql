-- Each hospital of a warehouse that is built from the two feeds alone.
WITH hospitals AS (FROM hospitals WHERE false),
weekly_beds AS (FROM weekly_beds WHERE false),
quality_ratings AS (FROM quality_ratings WHERE false),
weeks AS (
    SELECT
        hospital_id AS id, count(*) AS n, min(collection_week) AS first_week, max(collection_week) AS last_week,
        sum(beds_covid)::DOUBLE AS covid_bed_weeks
    FROM {{load_capacity_feed}}
    GROUP BY hospital_id
), scores AS (
    SELECT hospital_id AS id, count(*) AS n, last(quality_score ORDER BY rating_date) AS latest_score
    FROM {{load_rating_feed}}
    GROUP BY hospital_id
)
SELECT
    h.*, coalesce(weeks.n, 0) AS weekly_rows, coalesce(scores.n, 0) AS rating_rows,
    first_week, last_week, covid_bed_weeks, latest_score
FROM {{stream_hospital_upserts}} h LEFT JOIN weeks USING (id) LEFT JOIN scores USING (id)
