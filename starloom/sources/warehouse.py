"""Manage a warehouse folder: its named tables and the generations created by full refreshes."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.session import configure_session, create_scratch_folder
from starloom.sources.files import CommitLog, Location
from starloom.sources.table import Table

# Commit metadata key for the upstream table versions that a table was built from.
INPUTS = "inputs"
GENERATION_PREFIX = "generation-"


def current_generation(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed generation, or of ``folder`` itself if there is none."""
    root = Location(spark, folder)
    commit_log = CommitLog(root / "generations")
    commit = commit_log.read(commit_log.latest())
    return (root / commit["folder"]).path if commit else root.path


@contextmanager
def new_generation(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an empty staging path that replaces all content of ``folder`` if the block succeeds.

    Readers continue to see the previous generation while the block runs, or if it fails.
    """
    root = Location(spark, folder)
    commit_log = CommitLog(root / "generations")
    previous_version = commit_log.latest()
    name = f"{GENERATION_PREFIX}{previous_version + 1}-{uuid.uuid4().hex[:8]}"
    yield (root / name).path
    commit_log.add({"folder": name}, after=previous_version)


def superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the superseded generations and table versions, which are safe to delete while no job is running.

    The library never deletes them itself because it cannot detect active readers.
    """
    root = Location(spark, folder)
    warehouse = Warehouse(spark, folder)

    def is_superseded(child: Location) -> bool:
        if child.name.startswith(GENERATION_PREFIX):
            return child.path != warehouse.folder
        return root.path != warehouse.folder and Table(spark, child.path).exists()

    old_versions = [
        path
        for name in warehouse.names()
        for path in warehouse.table(name).superseded_folders()
    ]
    return [
        child.path for child in root.children() if is_superseded(child)
    ] + old_versions


class Warehouse:
    """The tables in a folder's current generation. Creating an instance configures the Spark session."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self.folder = current_generation(spark, folder)
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space, retained until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return a writable handle to a table, which need not exist yet."""
        return self._tables.setdefault(name, Table(self.spark, f"{self.folder}/{name}"))

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def versions(self, names: Iterable[str]) -> dict[str, int]:
        """Return the version of each table's last data change, so downstream steps can detect changed inputs."""
        return {name: self.table(name).last_change for name in names}

    def is_up_to_date(self, name: str) -> bool:
        """Return whether a table exists and no recorded input, direct or transitive, has changed since its build."""
        inputs = self.table(name).notes.get(INPUTS, {})
        return (
            self.table(name).exists()
            and self.versions(inputs) == inputs
            and all(map(self.is_up_to_date, inputs))
        )

    def names(self) -> list[str]:
        """List the names of all existing tables."""
        return [
            child.name
            for child in Location(self.spark, self.folder).children()
            if self.table(child.name).exists()
        ]

    def create_views(self) -> None:
        """Register each table's current version as a temporary view of the same name for ``spark.sql``."""
        for name in self.names():
            self[name].createOrReplaceTempView(name)
