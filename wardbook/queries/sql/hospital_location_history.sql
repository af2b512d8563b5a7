-- The versions of each hospital's name and place in the accepted capacity files.
WITH runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY hospital_id ORDER BY file_id) - row_number() OVER (
            PARTITION BY hospital_id, name, state, address, zip, fips, latitude, longitude ORDER BY file_id
        ) AS run
    FROM {{kept_capacity_rows}}
    WHERE accepted
)
SELECT
    hospital_id,
    row_number() OVER in_order::INTEGER AS version,
    min(file_id) AS from_file_id,
    lead(min(file_id)) OVER in_order AS to_file_id,
    name, state, address, zip, fips, latitude, longitude
FROM runs
GROUP BY hospital_id, name, state, address, zip, fips, latitude, longitude, run
WINDOW in_order AS (PARTITION BY hospital_id ORDER BY min(file_id))
