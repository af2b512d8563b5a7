-- How many of each week's reports had first arrived after how many days.
SELECT DISTINCT
    collection_week, delay_days,
    count(*) OVER (PARTITION BY collection_week, delay_days) AS reports,
    count(*) OVER by_delay AS reports_so_far,
    cume_dist() OVER by_delay AS share_so_far
FROM (
    SELECT week AS collection_week, (min(received_on) - week)::INTEGER AS delay_days
    FROM {{capacity_cells}} JOIN feed_files USING (file_id)
    WHERE hospital_id IS NOT NULL AND week IS NOT NULL
    GROUP BY hospital_id, week
)
WINDOW by_delay AS (PARTITION BY collection_week ORDER BY delay_days)
