-- For each delivered file, whether it loads and how many rows it affects.
WITH events AS (
    SELECT 'capacity' AS feed, file_id, 'read' AS kind FROM capacity_feed
    UNION ALL SELECT 'rating', file_id, 'read' FROM rating_feed
    UNION ALL SELECT 'capacity', file_id, if(accepted, 'kept', 'refused') FROM {{kept_capacity_rows}}
    UNION ALL SELECT 'rating', file_id, if(accepted, 'kept', 'refused') FROM {{kept_rating_rows}}
    UNION ALL SELECT 'capacity', file_id, 'inserted' FROM {{inserted_capacity_rows}}
    UNION ALL SELECT 'rating', file_id, 'inserted' FROM {{inserted_rating_rows}}
    UNION ALL
    SELECT 'rating', file_id, 'refused' FROM feed_files
    WHERE try_cast(regexp_extract(snapshot_date, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
)
SELECT
    file_id, feed,
    count(*) FILTER (kind = 'refused') = 0 AS accepted,
    count(*) FILTER (kind = 'read') AS rows_read,
    count(*) FILTER (kind = 'kept') AS hospitals_affected,
    count(*) FILTER (kind = 'inserted') AS facts_inserted
FROM feed_files LEFT JOIN events USING (file_id, feed)
WHERE feed IN ('capacity', 'rating')
GROUP BY ALL
