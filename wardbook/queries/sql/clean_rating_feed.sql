-- The kept rows of the accepted rating files, typed and dated.
SELECT row_id, file_id, hospital_id, rating_date, quality_score, type_of_hospital, type_of_ownership, emergency_service
FROM {{kept_rating_rows}}
WHERE accepted
