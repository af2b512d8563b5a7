-- The rating rows that a load adds to the rating table.
SELECT offer.*
FROM {{kept_rating_rows}} offer ANTI JOIN quality_ratings USING (hospital_id, rating_date)
WHERE accepted AND NOT unrated
QUALIFY row_number() OVER (PARTITION BY hospital_id, rating_date ORDER BY file_id) = 1
