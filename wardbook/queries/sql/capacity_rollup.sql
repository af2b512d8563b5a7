-- Beds and their use per week for counties, states and the nation.
SELECT
    collection_week,
    CASE grouping(state, fips) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'nation' END AS area_level,
    state, fips,
    count(*) AS hospital_count,
    sum(adult_beds)::DOUBLE AS adult_beds,
    sum(icu_beds)::DOUBLE AS icu_beds,
    sum(beds_covid)::DOUBLE AS beds_covid,
    sum(adult_bed_occupied) FILTER (adult_beds IS NOT NULL)
        / nullif(sum(adult_beds) FILTER (adult_bed_occupied IS NOT NULL), 0) AS bed_fraction
FROM weekly_beds JOIN hospitals h ON h.id = hospital_id
GROUP BY collection_week, ROLLUP (state, fips)
