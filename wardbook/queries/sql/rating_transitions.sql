-- How many hospitals moved from which score to which on each rating date.
SELECT *, hospital_count / sum(hospital_count) OVER (PARTITION BY rating_date, from_score) AS share
FROM (
    SELECT
        this.rating_date, earlier.quality_score AS from_score, this.quality_score AS to_score,
        count(*) AS hospital_count
    FROM quality_ratings this ASOF LEFT JOIN quality_ratings earlier
        ON this.hospital_id = earlier.hospital_id AND this.rating_date > earlier.rating_date
    GROUP BY ALL
)
