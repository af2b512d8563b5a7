-- The weekly rows that the capacity CSV files add, with their hospital's place after the load.
-- The parsable files stand in for the landed feed.
WITH capacity_feed AS (
    FROM {{read_capacity_csv}} WHERE file_id IN (SELECT file_id FROM {{check_csv_files}} WHERE parsable)
)
SELECT added.*, name, state, address, zip, fips, latitude, longitude
FROM {{stream_capacity_load}} added JOIN {{upsert_hospital_locations}} ON id = hospital_id
