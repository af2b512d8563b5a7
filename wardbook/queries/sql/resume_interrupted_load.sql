-- The control totals after an uninterrupted load of both feeds.
WITH loaded_hospitals AS {{stream_hospital_upserts}},
loaded_weeks AS {{load_capacity_feed}},
loaded_ratings AS {{load_rating_feed}},
hospitals AS (FROM loaded_hospitals),
weekly_beds AS (FROM loaded_weeks),
quality_ratings AS (FROM loaded_ratings)
FROM {{control_totals}}
