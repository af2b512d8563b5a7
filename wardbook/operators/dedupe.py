"""Deduplicate rows by key.

These operators use aggregations, so partial aggregation reduces even a heavily skewed key to one
row per task before the shuffle. Aggregating each column separately, rather than the row as a
struct, lets Spark use hash aggregation for numeric and date columns and avoid a sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the minimum ``order_by`` value for each key.

    ``extra_aggs`` are computed over all rows for the key; each replaces any column of the same name.
    """
    return _select_per_key(F.min_by, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the maximum ``order_by`` value for each key. See :func:`first_per_key`."""
    return _select_per_key(F.max_by, df, keys, order_by, extra_aggs)


def _select_per_key(
    agg_func: Callable[[str, Column | str], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    extra_aggs: dict[str, Column],
) -> DataFrame:
    column_aggs = {
        name: agg_func(name, order_by) for name in df.columns if name not in keys
    }
    return df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in (column_aggs | extra_aggs).items()]
    )
