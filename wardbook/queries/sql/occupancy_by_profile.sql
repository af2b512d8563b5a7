-- Yearly adult occupancy by hospital type, ownership and emergency service.
SELECT
    year(collection_week)::INTEGER AS report_year, attribute, category,
    count(DISTINCT hospital_id) AS hospital_count, count(*) AS hospital_weeks,
    sum(adult_bed_occupied) / nullif(sum(adult_beds), 0) AS bed_fraction
FROM weekly_beds JOIN (
    SELECT
        id AS hospital_id,
        unnest(['type_of_hospital', 'type_of_ownership', 'emergency_service']) AS attribute,
        unnest([type_of_hospital, type_of_ownership, if(emergency_service, 'Yes', 'No')]) AS category
    FROM hospitals
) USING (hospital_id)
WHERE adult_beds IS NOT NULL AND adult_bed_occupied IS NOT NULL
GROUP BY ALL
