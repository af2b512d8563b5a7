-- Every capacity row read and repaired, and whether any of its cells is unreadable.
SELECT
    *,
    (week IS NULL AND NOT week_missing)
        OR point_overflows
        OR row_id IN (SELECT row_id FROM {{measure_cells}} WHERE amount IS NULL AND NOT missing) AS unreadable
FROM {{capacity_cells}} JOIN {{repair_bed_measures}} USING (row_id)
