-- The hospital table after the last accepted rating file has set each hospital's profile.
WITH latest AS (
    FROM {{kept_rating_rows}} WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY hospital_id ORDER BY file_id DESC) = 1
)
SELECT * FROM hospitals WHERE id NOT IN (SELECT hospital_id FROM latest)
UNION ALL
SELECT
    hospital_id, name, state, address, zip, fips, latitude, longitude,
    l.type_of_hospital, l.type_of_ownership, l.emergency_service
FROM latest l LEFT JOIN hospitals ON id = hospital_id
