-- The hospital table after the last accepted capacity file has set each hospital's name and place.
WITH latest AS (
    FROM {{kept_capacity_rows}} WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY hospital_id ORDER BY file_id DESC) = 1
)
SELECT * FROM hospitals WHERE id NOT IN (SELECT hospital_id FROM latest)
UNION ALL
SELECT
    hospital_id, l.name, l.state, l.address, l.zip, l.fips, l.latitude, l.longitude,
    type_of_hospital, type_of_ownership, emergency_service
FROM latest l LEFT JOIN hospitals ON id = hospital_id
