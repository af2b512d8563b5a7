"""Window and date helpers for time series.

Callers first reduce their input to one row per key and date, so each window partition is bounded
by the number of dates regardless of input size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7


def date_window(date_col: str, *keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date. Range frame offsets are in days."""
    return Window.partitionBy(*keys).orderBy(F.unix_date(date_col))


def distinct_dates(df: DataFrame, date_col: str) -> list[dt.date]:
    """Collect the distinct dates in ascending order: one value per partition of a date-partitioned table."""
    return sorted(df.agg(F.collect_set(date_col)).first()[0])


def date_in(date_col: str, dates: Collection[dt.date | str]) -> Column:
    """Build a predicate testing whether ``date_col`` is in ``dates``. It can be pushed down to the scan."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return F.expr(f"`{date_col}` IN ({date_literals})") if dates else F.lit(False)
