-- The rating table after loading the rating files. Beside stored ids that came from a counter,
-- a new id is a 1, the hospital and the date.
FROM quality_ratings
UNION ALL
SELECT ('1' || hospital_id || strftime(rating_date, '%Y%m%d'))::BIGINT, hospital_id, rating_date, quality_score
FROM {{inserted_rating_rows}}
