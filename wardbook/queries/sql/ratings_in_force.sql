-- Each hospital's latest rating on or before 2022-12-02, and its latest strictly before.
WITH dated AS (
    SELECT
        *, lead(rating_date, 1, DATE '9999-12-31') OVER (PARTITION BY hospital_id ORDER BY rating_date) AS replaced_on
    FROM quality_ratings
)
SELECT
    hospital_id, latest.rating_date, latest.quality_score,
    earlier.rating_date AS prior_rating_date, earlier.quality_score AS prior_score
FROM (FROM dated WHERE rating_date <= DATE '2022-12-02' AND replaced_on > DATE '2022-12-02') latest
LEFT JOIN (FROM dated WHERE rating_date < DATE '2022-12-02' AND replaced_on >= DATE '2022-12-02') earlier
USING (hospital_id)
