-- The ten hospitals with the most COVID beds in each state and week.
SELECT
    collection_week, state,
    row_number() OVER (PARTITION BY collection_week, state ORDER BY beds_covid DESC, hospital_id)::INTEGER AS place,
    hospital_id, name, beds_covid,
    beds_covid / sum(beds_covid) OVER (PARTITION BY collection_week, state) AS state_share
FROM weekly_beds JOIN hospitals h ON h.id = hospital_id
WHERE beds_covid > 0
QUALIFY place <= 10
