-- How a load without the files received on four days differs from a load of all files.
WITH with_all AS MATERIALIZED {{loaded_rows}},
mistaken AS (
    SELECT file_id FROM feed_files WHERE received_on IN ('2024-11-11', '2024-11-20', '2025-08-14', '2025-10-02')
), with_the_rest AS MATERIALIZED (
    WITH capacity_feed AS (FROM capacity_feed ANTI JOIN mistaken USING (file_id)),
    rating_feed AS (FROM rating_feed ANTI JOIN mistaken USING (file_id))
    FROM {{loaded_rows}}
)
SELECT table_name, hospital_id, fact_date, 'changed' AS outcome, * EXCLUDE (table_name, hospital_id, fact_date)
FROM (FROM with_the_rest EXCEPT FROM with_all)
UNION ALL BY NAME
SELECT *, 'deleted' AS outcome
FROM (
    SELECT table_name, hospital_id, fact_date FROM with_all
    EXCEPT SELECT table_name, hospital_id, fact_date FROM with_the_rest
)
