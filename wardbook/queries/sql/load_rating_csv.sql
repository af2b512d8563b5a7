-- The ratings that the rating CSV files add, with their hospital's profile after the load.
-- The parsable files stand in for the landed feed.
WITH feed_files AS (
    FROM csv_files
), rating_feed AS (
    FROM {{read_rating_csv}} WHERE file_id IN (SELECT file_id FROM {{check_csv_files}} WHERE parsable)
)
SELECT hospital_id, rating_date, file_id, quality_score, h.type_of_hospital, h.type_of_ownership, h.emergency_service
FROM {{inserted_rating_rows}} JOIN {{upsert_hospital_profiles}} h ON id = hospital_id
