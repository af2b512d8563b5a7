"""Read tables by name from a directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardbook import schemas
from wardbook.schemas import Feed, TableSpec
from wardbook.sources.files import Location
from wardbook.sources.generations import Generation
from wardbook.sources.table import Table


class Tables:
    """Reader for the tables in a warehouse or in a directory of ``<name>.parquet`` datasets.

    Schemas are explicit, so opening a table reads no data files. All stored tables are read from
    the generation that was current when the first one was read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def parquet_path(self, spec: TableSpec) -> str | None:
        """Return the table's path if it is a plain Parquet dataset, otherwise None."""
        path = f"{self.folder}/{spec.name}.parquet"
        return path if Location(self.spark, path).exists() else None

    def read(self, spec: TableSpec) -> DataFrame:
        path = self.parquet_path(spec)
        if path:
            return self.spark.read.schema(spec.schema).parquet(path)
        folder = (
            self._generation.folder if spec in schemas.STORED_TABLES else self.folder
        )
        return Table(self.spark, f"{folder}/{spec.name}").read().select(*spec.columns)

    def reopened(self) -> Tables:
        return Tables(self.spark, self.folder)

    @cached_property
    def _generation(self) -> Generation:
        return Generation.current(self.spark, self.folder)

    @property
    def hospitals(self) -> DataFrame:
        return self.read(schemas.HOSPITALS)

    @property
    def weekly_beds(self) -> DataFrame:
        return self.read(schemas.WEEKLY_BEDS)

    @property
    def quality_ratings(self) -> DataFrame:
        return self.read(schemas.QUALITY_RATINGS)

    @property
    def feed_files(self) -> DataFrame:
        return self.read(schemas.FEED_FILES)

    @property
    def capacity_feed(self) -> DataFrame:
        return self.read(schemas.CAPACITY_FEED)

    @property
    def rating_feed(self) -> DataFrame:
        return self.read(schemas.RATING_FEED)

    @property
    def feeds(self) -> dict[Feed, DataFrame]:
        """The landing table of each feed."""
        return {feed: self.read(feed.landed) for feed in schemas.FEEDS}

    @property
    def csv_files(self) -> DataFrame:
        return self.read(schemas.CSV_FILES)

    @property
    def csv_records(self) -> DataFrame:
        return self.read(schemas.CSV_RECORDS)
