-- The weeks that no other week of the state within 56 days beats, or ties earlier.
WITH weeks AS (
    SELECT state, collection_week AS peak_week, sum(beds_covid) AS beds
    FROM weekly_beds JOIN hospitals h ON h.id = hospital_id
    GROUP BY ALL
)
SELECT
    state, peak_week, row_number() OVER (PARTITION BY state ORDER BY peak_week)::INTEGER AS wave,
    beds::DOUBLE AS covid_beds
FROM weeks w
WHERE beds > 0 AND NOT EXISTS (
    FROM weeks o
    WHERE o.state IS NOT DISTINCT FROM w.state AND abs(o.peak_week - w.peak_week) <= 56
        AND (o.beds > w.beds OR (o.beds = w.beds AND o.peak_week < w.peak_week))
)
