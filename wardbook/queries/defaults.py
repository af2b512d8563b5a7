"""Default parameter values for the queries."""

import datetime as dt

SELECTED_WEEK = dt.date(2022, 12, 2)
POST_LOAD_WEEK = dt.date(2024, 11, 1)
TRAINING_CUTOFF = dt.date(2022, 1, 1)
SELECTED_RATINGS = (3, 4, 5)
SELECTED_STATE = "TX"
ROLLBACK_DELIVERY_DATES = (
    dt.date(2024, 11, 11),
    dt.date(2024, 11, 20),
    dt.date(2025, 8, 14),
    dt.date(2025, 10, 2),
)
