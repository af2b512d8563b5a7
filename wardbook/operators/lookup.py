"""Skew-resistant joins to lookup tables with one or a few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.logic import all_of

_SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)
# Row identifier columns. When present, the salt is computed from these alone to avoid reading other columns.
_ROW_ID_COLUMNS = ("row_id", "id")
# Use more salt buckets than tasks, since several buckets may hash to the same partition.
_SALT_BUCKETS_PER_TASK = 4


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df`` with a lazy, skew-resistant inner or left join.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if the join shares no shuffle with an upstream or downstream aggregation or
    window. Adding the key hash to the join condition forces dedicated shuffles. If AQE skew join handling
    is disabled, skewed keys are salted instead. ``where`` is an additional join condition.
    """
    lookup_keys = [f"_lookup_{key}" for key in keys]
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    join_condition = _build_join_condition(keys, lookup_keys, match_nulls)
    if where is not None:
        join_condition &= where
    if all(
        df.sparkSession.conf.get(setting).lower() == "true"
        for setting in _SKEW_JOIN_SETTINGS
    ):
        # Cast first because equal values of different types, such as int and bigint, hash differently.
        cast_keys = [
            F.col(lookup_key).try_cast(dict(df.dtypes)[key])
            for key, lookup_key in zip(keys, lookup_keys)
        ]
        return df.join(
            lookup_df, join_condition & (F.hash(*keys) == F.hash(*cast_keys)), how
        ).drop(*lookup_keys)
    df, lookup_df = _salt_join_inputs(df, keys, lookup_df, lookup_keys)
    return df.join(
        lookup_df, join_condition & (F.col("_salt") == F.col("_piece")), how
    ).drop(*lookup_keys, "_salt", "_piece")


def _salt_join_inputs(
    df: DataFrame, keys: Sequence[str], lookup_df: DataFrame, lookup_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split each key into salt buckets in proportion to its row count, and replicate its lookup rows to each bucket.

    The salt is derived from row contents, so it is deterministic across task retries.
    """
    total_buckets = _SALT_BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    count_key_cols = [f"_counted_{key}" for key in keys]
    key_counts = df.groupBy(*keys).count().toDF(*count_key_cols, "count")
    row_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    # The fractions sum to 1, so fewer than total_buckets keys can have more than one bucket.
    skewed_keys = key_counts.select(
        *count_key_cols, F.ceil(row_fraction * total_buckets).alias("_pieces")
    ).filter("_pieces > 1")
    num_buckets = F.coalesce("_pieces", F.lit(1))

    def with_salt_column(
        input_df: DataFrame, join_keys: Sequence[str], name: str, salt_expr: Column
    ) -> DataFrame:
        joined_df = input_df.join(
            F.broadcast(skewed_keys),
            _build_join_condition(join_keys, count_key_cols, match_nulls=True),
            "left",
        )
        return joined_df.withColumn(name, salt_expr).drop(*skewed_keys.columns)

    hash_cols = [name for name in _ROW_ID_COLUMNS if name in df.columns] or df.columns
    return (
        with_salt_column(
            df, keys, "_salt", F.pmod(F.xxhash64(*hash_cols), num_buckets)
        ),
        with_salt_column(
            lookup_df,
            lookup_keys,
            "_piece",
            F.explode(F.sequence(F.lit(0), num_buckets - 1)),
        ),
    )


def _build_join_condition(
    left_keys: Sequence[str], right_keys: Sequence[str], match_nulls: bool
) -> Column:
    key_pairs = zip(map(F.col, left_keys), map(F.col, right_keys))
    return all_of(a.eqNullSafe(b) if match_nulls else a == b for a, b in key_pairs)
