"""Helpers for document keys and collision-free temporary column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or shared with a different text."""
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("digest"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
