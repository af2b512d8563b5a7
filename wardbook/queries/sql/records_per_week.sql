-- Records in each week up to 2022-12-02, against the nearest earlier week.
WITH weeks AS (
    SELECT collection_week, count(*) AS n FROM weekly_beds WHERE collection_week <= DATE '2022-12-02' GROUP BY ALL
)
SELECT
    this.collection_week, this.n AS hospital_records, earlier.n AS prev_week_records,
    this.n - earlier.n AS diff, diff * 100 / earlier.n AS percent_change
FROM weeks this ASOF LEFT JOIN weeks earlier ON this.collection_week > earlier.collection_week
