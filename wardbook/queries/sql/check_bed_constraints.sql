-- The raw measures that lie below zero or above their bound.
WITH amounts AS (
    FROM {{measure_cells}} WHERE amount IS NOT NULL
), limits(measure, parts) AS (
    VALUES
        ('adult_bed_occupied', ['adult_beds']),
        ('pediatric_bed_occupied', ['pediatric_beds']),
        ('icu_bed_occupied', ['icu_beds']),
        ('icu_covid', ['icu_bed_occupied']),
        ('beds_covid', ['adult_bed_occupied', 'pediatric_bed_occupied'])
), bounds AS (
    SELECT row_id, limits.measure, sum(amount)::DECIMAL(19, 6) AS bound
    FROM amounts JOIN limits ON list_contains(parts, amounts.measure)
    GROUP BY row_id, limits.measure, parts
    HAVING count(*) = len(parts)
)
SELECT row_id, measure, 'over_bound' AS rule, file_id, amount AS reported, bound
FROM amounts JOIN bounds USING (row_id, measure)
WHERE amount > bound
UNION ALL
SELECT row_id, measure, 'negative', file_id, amount, 0 FROM amounts WHERE amount < 0
