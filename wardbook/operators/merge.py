"""Merge a batch of rows into an existing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.logic import all_of


def upsert(
    stored: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates``, which must have one row per key, into ``stored`` and return the result.

    Every column in ``updates`` overwrites the stored value, even with null. Other columns keep their
    stored values and are null for inserted rows. If ``compare`` is given, an ``outcome`` column marks
    each row as ``inserted``, ``updated`` (a compared column changed) or ``unchanged``.
    """
    target_df = stored.withColumn("_stored", F.lit(True)).alias("old")
    source_df = updates.withColumn("_offered", F.lit(True)).alias("new")
    in_source = F.col("_offered").isNotNull()

    def merge_column(name: str):
        if name in keys or name not in updates.columns:
            return F.col(name)
        return (
            F.when(in_source, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
        )

    columns = [merge_column(name) for name in stored.columns]
    if compare:
        is_unchanged = all_of(
            F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in compare
        )
        outcome = F.when(F.col("_stored").isNull(), "inserted").when(
            in_source & ~is_unchanged, "updated"
        )
        columns.append(outcome.otherwise("unchanged").alias("outcome"))
    return target_df.join(source_df, list(keys), "full").select(columns)


def filter_new_rows(df: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``stored``."""
    return df.join(stored.select(*keys), list(keys), "left_anti")
