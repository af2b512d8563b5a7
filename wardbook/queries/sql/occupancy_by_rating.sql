-- Adult occupancy by rating in the week 2022-12-02.
SELECT quality_score, bed_fraction FROM {{occupancy_by_rating_all_weeks}} WHERE collection_week = DATE '2022-12-02'
