-- Each distinct point text of each hospital, with its coordinates or why it has none.
SELECT
    hospital_id, point_text, count(*) AS feed_rows,
    CASE
        WHEN point_text IS NULL THEN 'missing' WHEN point_overflows THEN 'overflow'
        WHEN latitude IS NULL THEN 'no_match' ELSE 'parsed'
    END AS status,
    if(point_overflows, NULL, latitude) AS latitude,
    if(point_overflows, NULL, longitude) AS longitude
FROM {{capacity_cells}}
WHERE hospital_id IS NOT NULL
GROUP BY ALL
