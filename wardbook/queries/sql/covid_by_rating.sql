-- COVID beds per week up to 2022-12-02, by the rating held on that day.
SELECT *, icu_covid / beds_covid AS icu_fraction
FROM (
    SELECT collection_week, quality_score, sum(beds_covid)::DOUBLE AS beds_covid, sum(icu_covid)::DOUBLE AS icu_covid
    FROM (SELECT *, DATE '2022-12-02' AS selected FROM weekly_beds) w
    ASOF JOIN quality_ratings q ON w.hospital_id = q.hospital_id AND selected >= rating_date
    WHERE collection_week <= selected
    GROUP BY ALL
)
WHERE beds_covid <> 0 AND icu_covid IS NOT NULL
