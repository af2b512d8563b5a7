-- Adult occupancy in each week, by the rating held strictly before that week.
SELECT
    collection_week, quality_score, count(*) AS hospital_count,
    sum(adult_bed_occupied) / nullif(sum(adult_beds), 0) AS bed_fraction
FROM weekly_beds w ASOF JOIN quality_ratings q ON w.hospital_id = q.hospital_id AND collection_week > rating_date
WHERE adult_beds IS NOT NULL AND adult_bed_occupied IS NOT NULL
GROUP BY ALL
