-- The capacity rows that a load doesn't insert, with the first reason that applies.
SELECT
    row_id, given.file_id, given.hospital_pk, given.week_text AS collection_week,
    CASE
        WHEN given.hospital_id IS NULL THEN 'bad_id'
        WHEN given.week_missing THEN 'missing_week'
        WHEN accepted IS NULL THEN 'repeated_hospital'
        WHEN NOT accepted THEN 'file_rejected'
        WHEN EXISTS (FROM weekly_beds w WHERE w.hospital_id = given.hospital_id AND w.collection_week = given.week)
            THEN 'already_stored'
        ELSE 'already_loaded'
    END AS reason
FROM {{capacity_cells}} given LEFT JOIN {{kept_capacity_rows}} USING (row_id)
WHERE row_id NOT IN (SELECT row_id FROM {{inserted_capacity_rows}})
