"""Aggregations and ratios over decimal columns.

Sums use exact decimal arithmetic and only the final division uses doubles, so results are
deterministic regardless of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def total(column: Column | str) -> Column:
    """Return the sum of the non-null values as a double, or null if there are none."""
    return F.sum(column).cast("double")


def sum_of_sums(first: str, second: str) -> Column:
    """Sum each column separately and add the totals, so a null in one doesn't drop the row's other value."""
    return (F.sum(first) + F.sum(second)).cast("double")


def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of the column sums, which is weighted, unlike the mean of per-row ratios."""
    return safe_divide(F.sum(numerator), F.sum(denominator))


def exact_mean(column: Column | str) -> Column:
    """Return the mean of the non-null values. Spark's ``avg`` would limit a decimal mean to ten places."""
    return safe_divide(F.sum(column), F.count(column))


def percent_change(current: Column, previous: Column) -> Column:
    return safe_divide((current - previous) * 100, previous)
