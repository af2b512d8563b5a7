"""Table commits are atomic and never modify or delete another writer's files."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import day, collect_tuples
from wardbook.scratch import materialize, create_scratch_folder, shared_folder
from wardbook.sources.files import Location
from wardbook.sources.table import ConcurrentWriteError, Table

FIRST = day("2022-01-07")
SECOND = day("2022-01-14")


def create_weekly_df(spark, *rows):
    return spark.createDataFrame(list(rows), "week date, beds int")


def read_bed_counts(table: Table, dates=None) -> list[int]:
    reopened_table = Table(table.spark, table.path)
    return sorted(
        value for (value,) in collect_tuples(reopened_table.read(dates), "beds")
    )


@pytest.fixture
def table(spark, tmp_path) -> Table:
    weekly_table = Table(spark, tmp_path / "a table", "week")
    weekly_table.overwrite(create_weekly_df(spark, (FIRST, 1), (SECOND, 2)))
    return weekly_table


def test_append_replace_and_overwrite(spark, table):
    table.append(create_weekly_df(spark, (SECOND, 3)))
    assert read_bed_counts(table) == [1, 2, 3]
    table.replace_dates(create_weekly_df(spark, (SECOND, 4)))
    assert read_bed_counts(table) == [1, 4]
    table.overwrite(table.read().withColumn("beds", F.col("beds") * 10))
    assert read_bed_counts(table) == [10, 40]
    assert len(table.unused_folders()) == 3


def test_read_by_date_prunes_partitions(table):
    assert read_bed_counts(table, [SECOND]) == [2]
    assert all("week=2022-01-14" in path for path in table.read([SECOND]).inputFiles())
    assert read_bed_counts(table, []) == []


def test_reader_keeps_snapshot_after_overwrite(spark, table):
    snapshot_df = table.read()
    table.overwrite(create_weekly_df(spark))
    assert (snapshot_df.count(), read_bed_counts(table)) == (2, [])


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = create_weekly_df(spark, (FIRST, 5)).withColumn(
        "beds", F.raise_error("lost").cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    assert read_bed_counts(table) == [1, 2]


def test_uncommitted_files_are_not_read(spark, table):
    create_weekly_df(spark, (FIRST, 99)).write.partitionBy("week").parquet(
        f"{table.path}/batch=abandoned"
    )
    assert read_bed_counts(table) == [1, 2]
    assert table.unused_folders() == [f"{table.path}/batch=abandoned"]


def test_concurrent_write_is_rejected(spark, table):
    stale_writer = Table(spark, table.path)
    table.append(create_weekly_df(spark, (FIRST, 3)))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(create_weekly_df(spark, (FIRST, 4)))
    assert read_bed_counts(table) == [1, 2, 3]


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="beds"):
        table.append(
            create_weekly_df(spark, (FIRST, 3)).withColumn("beds", F.lit("three"))
        )


def test_linked_files_are_never_modified(spark, tmp_path):
    source_df = create_weekly_df(spark, (FIRST, 1), (SECOND, 2))
    source_path = tmp_path / "source"
    source_df.write.parquet(str(source_path))
    original_contents = {path: path.read_bytes() for path in source_path.iterdir()}
    table = Table(spark, tmp_path / "table", "week")
    table.link(source_path, source_df.schema)
    table.append(create_weekly_df(spark, (FIRST, 3)))
    table.replace_dates(create_weekly_df(spark, (SECOND, 4)))
    assert (read_bed_counts(table), read_bed_counts(table, [FIRST])) == (
        [1, 3, 4],
        [1, 3],
    )
    assert {
        path: path.read_bytes() for path in source_path.iterdir()
    } == original_contents


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_scratch_folder_is_under_shared_root_and_cleanup_keeps_root(spark):
    scratch_root = Location(spark, shared_folder(spark))
    with create_scratch_folder(spark, "test") as scratch_folder:
        files = materialize(spark.range(3), scratch_folder).inputFiles()
        assert files and all(
            str(Location(spark, path)).startswith(f"{scratch_root}/") for path in files
        )
    assert scratch_root.exists() and not scratch_folder.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
