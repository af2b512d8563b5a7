"""Point-in-time lookups and as-of joins against history tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.dedupe import last_per_key
from wardbook.operators.lookup import join_lookup


def latest_as_of(
    history: DataFrame, key: str, date_col: str, as_of_date: dt.date, *, inclusive: bool
) -> DataFrame:
    """Return the latest record per key before ``as_of_date`` (on or before it if ``inclusive``)."""
    date_filter = (
        F.col(date_col) <= F.lit(as_of_date)
        if inclusive
        else F.col(date_col) < F.lit(as_of_date)
    )
    return last_per_key(history.filter(date_filter), [key], date_col)


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    history_date_col: str,
    *,
    inclusive: bool,
    how: str = "inner",
    constants: DataFrame | None = None,
) -> DataFrame:
    """Join each row to its key's latest history record before the row's date (on or before it if ``inclusive``).

    The history is converted to non-overlapping validity intervals, so each row has at most one match.
    Only the history is sorted, after deduplication by key and date; ``df`` only takes part in an equi-join.
    ``constants`` holds time-invariant attributes, one row per key. They are added in the same left join,
    even for rows that predate the key's first history record.
    """
    value_cols = [
        name for name in history.columns if name not in (key, history_date_col)
    ]
    if constants is not None:
        history = history.unionByName(constants.select(key), allowMissingColumns=True)
    intervals = (
        history.groupBy(key, history_date_col)
        .agg(F.max(F.struct(*value_cols)).alias("_entry"))
        .select(key, history_date_col, "_entry.*")
        .withColumn(
            "_next",
            F.lead(history_date_col).over(
                Window.partitionBy(key).orderBy(history_date_col)
            ),
        )
    )

    def has_started(start_col: str):
        return (
            F.col(start_col) <= F.col(date_col)
            if inclusive
            else F.col(start_col) < F.col(date_col)
        )

    interval_started = has_started(history_date_col)
    if constants is not None:
        intervals = intervals.join(constants, key, "left")
        interval_started = interval_started | F.col(history_date_col).isNull()
    is_effective = interval_started & (F.col("_next").isNull() | ~has_started("_next"))
    return join_lookup(df, intervals, [key], how, where=is_effective).drop("_next")
