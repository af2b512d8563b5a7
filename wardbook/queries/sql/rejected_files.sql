-- The files that a load rejects, listed or not, and why.
WITH events AS (
    SELECT 'capacity' AS feed, file_id, 'read' AS kind FROM capacity_feed
    UNION ALL SELECT 'rating', file_id, 'read' FROM rating_feed
    UNION ALL SELECT 'capacity', file_id, 'refused' FROM {{kept_capacity_rows}} WHERE NOT accepted
    UNION ALL SELECT 'rating', file_id, 'refused' FROM {{kept_rating_rows}} WHERE NOT accepted
    UNION ALL SELECT feed, file_id, 'listed' FROM feed_files
)
SELECT
    file_id, events.feed, file_name,
    CASE
        WHEN events.feed = 'rating' AND try_cast(regexp_extract(snapshot_date, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
        THEN 'no_snapshot_date' ELSE 'unreadable_cell'
    END AS rejection,
    count(*) FILTER (kind = 'read') AS rows_read,
    count(*) FILTER (kind = 'refused') AS rows_kept
FROM events LEFT JOIN feed_files USING (file_id)
GROUP BY ALL
HAVING rows_kept > 0 OR rejection = 'no_snapshot_date'
