-- The bed counts that are more than three times above or below their hospital's median.
WITH compared AS (
    SELECT *, median(adult_beds::DECIMAL(24, 7)) OVER (PARTITION BY hospital_id) AS middle FROM weekly_beds
)
SELECT
    hospital_id, collection_week, adult_beds, middle::DOUBLE AS median_beds, adult_beds / middle AS ratio,
    if(adult_beds > middle, 'high', 'low') AS direction
FROM compared
WHERE middle > 0 AND (adult_beds > 3 * middle OR 3 * adult_beds < middle)
