"""Atomic replacement of all tables in a warehouse.

A generation is a directory holding the stored tables and everything derived from them. The first is the
warehouse root. Later generations are staged, and become visible once a numbered commit file references them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from wardbook.sources.files import Location
from wardbook.sources.table import ConcurrentWriteError

_COMMITS_DIR = "_generations"
_GENERATION_PREFIX = "generation-"


@dataclass(frozen=True)
class Generation:
    root: Location
    number: int = 0
    name: str | None = None

    @classmethod
    def current(cls, spark: SparkSession, warehouse: str) -> Generation:
        root = Location(spark, warehouse)
        latest = (root / _COMMITS_DIR).last_name("[0-9]*")
        return (
            cls(root, int(latest), (root / f"{_COMMITS_DIR}/{latest}").read_text())
            if latest
            else cls(root)
        )

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.name}" if self.name else str(self.root)

    def successor(self) -> Generation:
        """Return a new, empty generation that is invisible to readers until committed."""
        return Generation(
            self.root, self.number + 1, _GENERATION_PREFIX + uuid.uuid4().hex
        )

    def commit(self) -> None:
        try:
            (self.root / f"{_COMMITS_DIR}/{self.number:010d}").write_new(
                self.name.encode()
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another job replaced {self.root} first."
            ) from error

    def other_folders(self) -> list[str]:
        """Return the directories of superseded or uncommitted generations, excluding the warehouse root."""
        return [
            f"{self.root}/{name}"
            for name in self.root.names(f"{_GENERATION_PREFIX}*")
            if name != self.name
        ]
