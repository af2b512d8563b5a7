-- The kinds of cell and the range of usable values, per capacity file and measure.
SELECT
    file_id, measure,
    count(*) FILTER (missing) AS missing_cells,
    count(*) FILTER (NOT missing AND amount IS NULL) AS unreadable_cells,
    count(*) FILTER (amount < 0) AS negative_cells,
    count(*) FILTER (amount = 0) AS zero_cells,
    count(*) FILTER (amount > 0) AS positive_cells,
    min(amount::DOUBLE) FILTER (amount >= 0) AS min_value,
    max(amount::DOUBLE) FILTER (amount >= 0) AS max_value,
    avg(amount) FILTER (amount >= 0) AS mean_value
FROM {{measure_cells}}
GROUP BY ALL
