"""Data quality checks that count violations of constraints Parquet doesn't enforce.

Every check returns one row per rule: ``rule``, ``rows_checked``, ``violations`` and ``undecided``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.logic import all_of
from wardbook.operators.reshape import explode_structs, build_struct


def check_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate row-level rules in a single scan. As with SQL CHECK constraints, a null result passes."""
    return _summarize_rule_results(
        df.select(*_rule_result_columns(rules), F.lit(1).alias("count")), rules
    )


def check_unique(
    df: DataFrame, keys: Sequence[str], rule: str, **extra_rules: Sequence[str]
) -> DataFrame:
    """Count rows with duplicate keys. The keys in ``extra_rules`` are checked in the same scan."""
    rules = {rule: keys, **extra_rules}
    columns = list(dict.fromkeys(name for key in rules.values() for name in key))

    def is_grouped_by(key: Sequence[str]) -> Column:
        return all_of(F.grouping(name) == int(name not in key) for name in columns)

    unique_checks = {
        name: F.when(is_grouped_by(key), F.count("*") == 1)
        for name, key in rules.items()
    }
    grouped_df = df.groupingSets(list(rules.values()), *columns).agg(
        *_rule_result_columns(unique_checks), F.count("*").alias("count")
    )
    # A rule evaluates to null on other rules' grouping sets, so exclude those from its counts.
    adjusted_counts = {
        "rows_checked": F.col("rows_checked") - F.col("undecided"),
        "undecided": F.lit(0).cast("long"),
    }
    return _summarize_rule_results(grouped_df, rules).withColumns(adjusted_counts)


def check_foreign_key(
    df: DataFrame,
    foreign_key: str,
    parents: DataFrame,
    key: str,
    rule: str,
    **row_rules: Column,
) -> DataFrame:
    """Count rows whose ``foreign_key`` matches no ``key`` in ``parents``, checking ``row_rules`` in the same scan."""
    parent_keys = parents.select(F.col(key).alias("_parent")).distinct()
    grouped_df = (
        df.groupBy(foreign_key, *_rule_result_columns(row_rules))
        .count()
        .join(parent_keys, F.col(foreign_key) == F.col("_parent"), "left")
    )
    return _summarize_rule_results(
        grouped_df.withColumn(rule, F.col("_parent").isNotNull()), [rule, *row_rules]
    )


def _rule_result_columns(rules: Mapping[str, Column]) -> list[Column]:
    return [condition.alias(rule) for rule, condition in rules.items()]


def _summarize_rule_results(results_df: DataFrame, rules: Collection[str]) -> DataFrame:
    """Aggregate results per rule. Each input row represents ``count`` rows with the same rule results."""

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    rule_summaries = [
        build_struct(
            rule=rule,
            rows_checked=count_where(F.lit(True)),
            violations=count_where(~F.col(rule)),
            undecided=count_where(F.col(rule).isNull()),
        ).alias(rule)
        for rule in rules
    ]
    return explode_structs(results_df.agg(*rule_summaries), [], map(F.col, rules))
