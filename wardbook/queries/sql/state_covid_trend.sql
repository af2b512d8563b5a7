-- Each state's COVID beds per week, with a four-week average and a like-for-like change.
WITH weeks AS (
    SELECT
        state, this.collection_week, sum(this.beds_covid) AS beds, count(earlier.beds_covid) AS matched_hospitals,
        sum(this.beds_covid - earlier.beds_covid)::DOUBLE AS matched_change
    FROM weekly_beds this
    JOIN hospitals h ON h.id = this.hospital_id
    LEFT JOIN weekly_beds earlier
        ON earlier.hospital_id = this.hospital_id AND earlier.collection_week = this.collection_week - 7
    WHERE this.beds_covid IS NOT NULL
    GROUP BY ALL
)
SELECT
    state, collection_week, beds::DOUBLE AS covid_beds,
    (
        SELECT avg(o.beds) FROM weeks o
        WHERE o.state IS NOT DISTINCT FROM w.state AND w.collection_week - o.collection_week BETWEEN 0 AND 27
    ) AS four_week_avg,
    matched_hospitals, matched_change
FROM weeks w
