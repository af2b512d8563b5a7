-- The free ICU beds of 2022-12-02 at, and within 20 km of, each located hospital.
WITH free AS (
    SELECT hospital_id, greatest(icu_beds - icu_bed_occupied, 0) AS beds
    FROM weekly_beds
    WHERE collection_week = DATE '2022-12-02' AND icu_beds - icu_bed_occupied IS NOT NULL
), near AS (
    SELECT id, other_id, beds
    FROM {{hospital_distances}} LEFT JOIN free ON hospital_id = other_id
    WHERE km <= 20 AND id <> other_id
)
SELECT
    id AS hospital_id, own.beds::DOUBLE AS own_free_beds, count(other_id) AS neighbors,
    count(*) FILTER (near.beds >= 1) AS neighbors_with_room, coalesce(sum(near.beds), 0)::DOUBLE AS nearby_free_beds
FROM {{located_hospitals}} LEFT JOIN near USING (id) LEFT JOIN free own ON own.hospital_id = id
GROUP BY id, own.beds
