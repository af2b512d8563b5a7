"""Deterministic fact ids derived from the natural key, so they need no counter and are stable across retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.cells import is_valid_id

# Exclusive upper bound on derived ids: six hospital id digits plus eight date digits.
ID_BLOCK_SIZE = 10**14
_MAX_BLOCK_INDEX = (2**63 - 1) // ID_BLOCK_SIZE - 1


def fact_id(hospital_id: Column, date: Column) -> Column:
    """Return the six-digit hospital id followed by ``yyyyMMdd``, or null if the hospital id is invalid."""
    numeric_id = F.when(is_valid_id(hospital_id), hospital_id).cast("long")
    return (
        numeric_id * 10**8
        + F.year(date) * 10**4
        + F.month(date) * 100
        + F.dayofmonth(date)
    )


def find_free_id_offset(facts_df: DataFrame, date_column: str) -> int:
    """Return an offset that keeps derived ids from colliding with externally assigned ids in ``facts_df``.

    The 64-bit range holds about 92,000 blocks of ``ID_BLOCK_SIZE`` ids. This picks the first block in which
    every id is derived from its row's key, so at most that many indices are collected. Sequential ids need
    no full scan: one row rules out the first block, and Parquet statistics show that the rest are empty.
    """
    row_id = F.col("id")
    external_df = facts_df.filter(
        ~(row_id % ID_BLOCK_SIZE).eqNullSafe(
            fact_id(F.col("hospital_id"), F.col(date_column))
        )
    )
    if external_df.filter(row_id.between(0, ID_BLOCK_SIZE - 1)).isEmpty():
        return 0
    higher_blocks_df = external_df.filter(row_id >= ID_BLOCK_SIZE)
    used_blocks = (
        set()
        if higher_blocks_df.isEmpty()
        else set(
            higher_blocks_df.agg(
                F.collect_set(F.expr(f"id div {ID_BLOCK_SIZE}"))
            ).first()[0]
        )
    )
    for block in range(1, _MAX_BLOCK_INDEX + 1):
        if block not in used_blocks:
            return block * ID_BLOCK_SIZE
    raise ValueError(
        "The stored ids leave no free range; copy the table with derived ids first."
    )
