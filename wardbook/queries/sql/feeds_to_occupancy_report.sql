-- Occupancy by rating in the week 2024-11-01, once both feeds are loaded.
SELECT
    quality_score, count(*) AS hospital_count,
    sum(adult_bed_occupied) / nullif(sum(adult_beds), 0) AS bed_fraction
FROM {{load_capacity_feed}} w
ASOF JOIN {{load_rating_feed}} q ON w.hospital_id = q.hospital_id AND collection_week > rating_date
WHERE collection_week = DATE '2024-11-01' AND adult_beds IS NOT NULL AND adult_bed_occupied IS NOT NULL
GROUP BY ALL
