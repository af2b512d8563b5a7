-- Bed totals of the five latest weeks up to 2022-12-02.
SELECT
    collection_week,
    sum(adult_beds)::DOUBLE AS adult_beds,
    sum(pediatric_beds)::DOUBLE AS pediatric_beds,
    (sum(adult_bed_occupied) + sum(pediatric_bed_occupied))::DOUBLE AS beds_used,
    (sum(beds_covid) + sum(icu_covid))::DOUBLE AS beds_covid,
    'Week ' || age AS week_label,
    age = 1 AS is_current
FROM (
    SELECT *, dense_rank() OVER (ORDER BY collection_week DESC) AS age
    FROM weekly_beds WHERE collection_week <= DATE '2022-12-02'
)
WHERE age <= 5
GROUP BY collection_week, age
