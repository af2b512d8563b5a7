-- The capacity rows that a load adds to the weekly table.
SELECT offer.*
FROM {{kept_capacity_rows}} offer ANTI JOIN weekly_beds USING (hospital_id, collection_week)
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY hospital_id, collection_week ORDER BY file_id) = 1
