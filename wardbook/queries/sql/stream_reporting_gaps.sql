-- The spells of 14 days or more after a hospital's reported week.
WITH reported AS (
    SELECT DISTINCT hospital_id, week FROM {{capacity_cells}} WHERE hospital_id IS NOT NULL AND week IS NOT NULL
)
FROM (
    SELECT
        this.hospital_id, this.week AS last_week, later.week AS next_week,
        (coalesce(later.week, (SELECT max(week) FROM reported)) - this.week)::INTEGER AS gap_days
    FROM reported this ASOF LEFT JOIN reported later ON this.hospital_id = later.hospital_id AND this.week < later.week
)
WHERE gap_days >= 14
