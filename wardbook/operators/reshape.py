"""Helpers for building and exploding structs and for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_struct(**fields: object) -> Column:
    """Build a struct from the given fields, treating non-Column values as literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def explode_structs(
    df: DataFrame, keep_cols: Sequence[Column | str], structs: Iterable[Column]
) -> DataFrame:
    """Explode each row into one row per non-null struct, with ``keep_cols`` followed by the struct's fields.

    Conditions inside the structs are evaluated once. In a ``where`` clause, Spark would inline
    each derived column's expression at every reference.
    """
    exploded_df = df.withColumn("_record", F.explode(F.array(*structs)))
    return exploded_df.filter(F.col("_record").isNotNull()).select(
        *keep_cols, "_record.*"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
