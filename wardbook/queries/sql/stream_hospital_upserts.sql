-- The hospital table after both feeds have set their own columns.
SELECT
    id, l.name, l.state, l.address, l.zip, l.fips, l.latitude, l.longitude,
    p.type_of_hospital, p.type_of_ownership, p.emergency_service
FROM {{upsert_hospital_locations}} l FULL JOIN {{upsert_hospital_profiles}} p USING (id)
