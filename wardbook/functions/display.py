"""Display formatting for dashboard values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RGB map colors for hospitals with and without an emergency service.
EMERGENCY_COLOR = [0, 255, 0]
NO_EMERGENCY_COLOR = [255, 0, 0]


def format_date(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM-dd")


def percent_text(percent: Column) -> Column:
    """Format a percentage to two decimal places, rounding half to even, e.g. ``-40.00%``."""
    return F.concat(
        F.call_function("format_number", percent, F.lit("0.00")), F.lit("%")
    )


def emergency_label(has_service: Column) -> Column:
    """Return ``Yes`` or ``No``, treating null as ``No``."""
    return F.when(has_service, "Yes").otherwise("No")


def emergency_color(has_service: Column) -> Column:
    return F.when(has_service, F.lit(EMERGENCY_COLOR)).otherwise(
        F.lit(NO_EMERGENCY_COLOR)
    )
