-- Every weekly row with its hospital's attributes, its rating then, and its occupancies.
SELECT
    w.hospital_id, collection_week, state, fips, type_of_hospital, type_of_ownership, emergency_service,
    quality_score, rating_date, adult_beds, beds_covid,
    adult_bed_occupied / nullif(adult_beds, 0) AS adult_fraction,
    pediatric_bed_occupied / nullif(pediatric_beds, 0) AS pediatric_fraction,
    icu_bed_occupied / nullif(icu_beds, 0) AS icu_bed_fraction
FROM weekly_beds w
LEFT JOIN hospitals h ON h.id = w.hospital_id
ASOF LEFT JOIN quality_ratings q ON w.hospital_id = q.hospital_id AND collection_week >= rating_date
