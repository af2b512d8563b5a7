"""Define the constraints on the stored tables and validate incoming rows against them."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.logic import all_not_null
from wardbook.operators.lookup import join_lookup
from wardbook.schemas import MEASURES, UPPER_BOUNDS, WEEKLY_BEDS, TableSpec


def upper_bound(measure: str) -> Column:
    """Return the maximum allowed value of a measure, computed from the row's other measures."""
    return reduce(operator.add, map(F.col, UPPER_BOUNDS[measure]))


def row_rules(spec: TableSpec) -> dict[str, Column]:
    """Return the row-level constraints by name. As with a SQL CHECK constraint, a null result passes."""
    rules = {"id_present": all_not_null("id")}
    if spec.date_column:
        rules["required_present"] = all_not_null(
            *[name for name in spec.required if name != "id"]
        )
    if spec is WEEKLY_BEDS:
        rules |= {f"{name}_min": F.col(name) >= 0 for name in MEASURES}
        rules |= {
            f"{name}_max": F.col(name) <= upper_bound(name) for name in UPPER_BOUNDS
        }
    return rules


def unique_keys(spec: TableSpec) -> dict[str, list[str]]:
    return {"id_unique": ["id"]} | (
        {"key_unique": spec.key} if spec.date_column else {}
    )


def with_constraint_violations(
    spec: TableSpec,
    incoming: DataFrame,
    hospitals: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add ``broken_rules``, listing the constraints each row would violate if all were appended to ``stored``.

    Id checks are skipped if there is no ``id`` column, since valid ids are assigned later.
    Null keys pass the uniqueness and foreign key checks.
    """
    skipped_rules = () if "id" in incoming.columns else ("id_present", "id_unique")
    rules = {
        rule: condition
        for rule, condition in row_rules(spec).items()
        if rule not in skipped_rules
    }

    def flag_matches(df: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
        return join_lookup(
            df, keys.withColumn(flag_column, F.lit(True)), keys.columns, "left"
        )

    def find_duplicate_keys(key: Sequence[str]) -> DataFrame:
        all_keys = (
            incoming.select(*key)
            if stored is None
            else incoming.select(*key).union(stored.select(*key))
        )
        return (
            all_keys.filter(all_not_null(*key))
            .groupBy(*key)
            .count()
            .filter("count > 1")
            .drop("count")
        )

    df = incoming
    for rule, key in unique_keys(spec).items():
        if rule not in skipped_rules:
            df, rules[rule] = (
                flag_matches(df, find_duplicate_keys(key), f"_{rule}_broken"),
                F.col(f"_{rule}_broken").isNull(),
            )
    if spec.date_column:
        df = flag_matches(
            df,
            hospitals.select(F.col("id").alias("hospital_id")).distinct(),
            "_is_known",
        )
        rules["hospital_exists"] = (
            F.col("hospital_id").isNull() | F.col("_is_known").isNotNull()
        )
    violations = F.array_remove(
        F.array(*[F.when(~rules[rule], rule).otherwise("") for rule in sorted(rules)]),
        "",
    )
    return df.select(*incoming.columns, violations.alias("broken_rules"))
