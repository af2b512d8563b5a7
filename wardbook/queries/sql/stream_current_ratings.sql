-- Each hospital's two latest ratings once the rating files are loaded.
SELECT
    hospital_id, max(rating_date) AS rating_date,
    list(quality_score ORDER BY rating_date DESC)[1] AS quality_score,
    list(quality_score ORDER BY rating_date DESC)[2] AS previous_score,
    count(*) AS rating_count
FROM {{load_rating_feed}}
GROUP BY hospital_id
