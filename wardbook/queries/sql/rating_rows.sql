-- Every rating row read, with the date of its file's snapshot.
SELECT
    row_id, file_id, facility_id, emergency_services, hospital_overall_rating,
    CASE WHEN regexp_full_match(facility_id, '[0-9]{6}') THEN facility_id END AS hospital_id,
    CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d\d-\d\d') THEN try_cast(snapshot_date AS DATE) END
        AS rating_date,
    CASE WHEN hospital_type NOT IN {{missing_tokens}} THEN hospital_type END AS type_of_hospital,
    CASE WHEN hospital_ownership NOT IN {{missing_tokens}} THEN hospital_ownership END AS type_of_ownership,
    CASE
        WHEN regexp_full_match(lower(emergency_services), ' *(yes|y|true|t|1) *') THEN true
        WHEN regexp_full_match(lower(emergency_services), ' *(no|n|false|f|0) *') THEN false
    END AS emergency_service,
    CASE WHEN regexp_full_match(hospital_overall_rating, ' *[+-]?[0-9]+ *')
        THEN try_cast(hospital_overall_rating AS INTEGER) END AS quality_score,
    coalesce(hospital_overall_rating, '') IN (FROM {{missing_tokens}} UNION SELECT 'Not Available') AS unrated,
    emergency_service IS NULL AND coalesce(emergency_services, '') NOT IN {{missing_tokens}} AS bad_flag
FROM rating_feed LEFT JOIN feed_files USING (file_id)
