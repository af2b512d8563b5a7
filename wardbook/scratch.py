"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. That cuts their lineage, lets them outlive any
executor, and tells Spark their true size, which it checks before it broadcasts one in a join.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.files import TemporaryFolder


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardbook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty scratch folder that exists until it is removed or the application ends."""
    return TemporaryFolder(spark, shared_folder(spark), f"wardbook-{label}")


def materialize(rows: DataFrame, folder: TemporaryFolder | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to ``folder`` (a new scratch folder by default) and read them back."""
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'stage')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
