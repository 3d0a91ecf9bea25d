"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old data before the new data exists, and cannot replace a folder
that the same job reads. Each write therefore goes to a new folder, and a small manifest lists the
committed folders that make up the table. It also holds commit metadata (``notes``), such as the last
applied micro-batch, so that data and progress stay consistent. This module never deletes files.

A table may be partitioned by a SQL expression, set on its first write. A merge then reads
and overwrites only the affected partitions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.errors import NotLoadedError
from starloom.operators.frames import align_to_schema, union_by_name
from starloom.sources.catalog import MONOTONIC_COLUMNS
from starloom.sources.files import CommitLog, Location

Check = Callable[[DataFrame], None]
Progress = Mapping[str, Any]
# Commit metadata. A callable is evaluated after the write, so it can report metrics observed while writing.
Notes = Progress | Callable[[], Progress]
# Data folders keyed by write schema. There are multiple schemas only if the source has gained columns.
Folders = dict[str, list[str]]
# Partition values as strings. None selects the whole table.
Partitions = Collection[str] | None

PARTITION = "part"
# Hashes and GUIDs make up most of the stored bytes, and Snappy cannot compress hexadecimal strings.
COMPRESSION = "zstd"
# Delta encoding is more compact than dictionary encoding for monotonically increasing values.
ENCODING = {"parquet.writer.version": "v2"} | {
    f"parquet.enable.dictionary#{name}": "false" for name in MONOTONIC_COLUMNS
}


class Table:
    """A versioned Parquet table that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.name = self.location.name
        self._data = self.location / "data"
        self._ledger = CommitLog(self.location / "versions")

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table does not exist yet."""
        return self._ledger.latest()

    @property
    def last_change(self) -> int:
        """The version of the last data change, ignoring metadata-only and layout-only commits."""
        return self._pointer.get("last_change", 0)

    @property
    def notes(self) -> Mapping[str, Any]:
        """The commit metadata as of the current version."""
        return self._pointer.get("notes", {})

    @property
    def schema(self) -> StructType:
        """The current schema, which is empty if the table does not exist yet."""
        return _parse_schema(self._pointer["schema"]) if self.exists() else StructType()

    @property
    def partition_by(self) -> str | None:
        """The SQL partition expression, or None if the table is unpartitioned."""
        return self._pointer.get("partition_by")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version > 0

    def noted_time(self, key: str) -> datetime | None:
        """Return the timestamp stored under ``key`` in the commit metadata, if any."""
        timestamp = self.notes.get(key)
        return datetime.fromisoformat(timestamp) if timestamp else None

    def notes_after(self, version: int) -> list[Mapping[str, Any]]:
        """Return the commit metadata of each version after ``version``, oldest first."""
        return [
            self._ledger.read(later_version)["notes"]
            for later_version in range(version + 1, self.version + 1)
        ]

    def superseded_folders(self) -> list[str]:
        """List the folders from earlier or failed writes that the current version does not reference."""
        in_use = {path.split("/")[0] for path in _data_paths(self._pointer)}
        return [
            folder.path for folder in self._data.children() if folder.name not in in_use
        ]

    def partitions_where(self, predicate: Callable[[str], bool]) -> Partitions:
        """Return the existing partition values that satisfy ``predicate``, or None if unpartitioned."""
        return (
            set(filter(predicate, map(_partition_of, _data_paths(self._pointer))))
            if self.partition_by
            else None
        )

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the distinct partition values of the rows in ``df``, or None if unpartitioned."""
        if not self.partition_by:
            return None
        return {
            value
            for (value,) in df.selectExpr(f"string({self.partition_by})")
            .distinct()
            .collect()
        }

    def read(self, partitions: Partitions = None, appended_after: int = 0) -> DataFrame:
        """Read the table, optionally limited to ``partitions`` or to rows added since version ``appended_after``."""
        if not (manifest := self._pointer):
            raise NotLoadedError(f"There is no table at {self.location.path}")
        earlier_paths = _data_paths(self._ledger.read(appended_after))
        folders = _filter_folders(
            manifest,
            lambda path: path not in earlier_paths
            and _is_in_partitions(partitions, path),
        )
        return self._scan(folders, manifest["schema"])

    def create(self, schema: StructType, partition_by: str | None = None) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(
                0,
                None,
                schema=_serialize_schema(schema),
                partition_by=partition_by,
                last_change=1,
            )

    def annotate(self, notes: Notes | None) -> None:
        """Commit metadata without changing the data."""
        self._publish(self.version, notes)

    def append(
        self, df: DataFrame, notes: Notes | None = None, partition_by: str | None = None
    ) -> None:
        """Append ``df`` and adopt its schema. Existing rows are aligned to the new schema on read."""
        self.replace(df, notes, partition_by=partition_by, partitions=())

    def replace(
        self,
        df: DataFrame,
        notes: Notes | None = None,
        check: Check | None = None,
        partition_by: str | None = None,
        partitions: Partitions = None,
    ) -> None:
        """Overwrite the whole table, or only ``partitions``, with ``df``. Rows for other partitions are appended.

        ``check`` validates the written rows before the commit and can abort it by raising.
        """
        version = self.version
        schema_json = _serialize_schema(df.schema)
        partition_by = self.partition_by if version else partition_by
        written_paths = self._write(df, partition_by)
        if check:
            check(self._scan({schema_json: written_paths}, schema_json))
        folders = _filter_folders(
            self._ledger.read(version),
            lambda path: not _is_in_partitions(partitions, path),
        )
        folders[schema_json] = folders.get(schema_json, []) + written_paths
        updates = {
            "schema": schema_json,
            "partition_by": partition_by,
            "folders": folders,
        }
        self._publish(version, notes, **updates, last_change=version + 1)

    def rearrange(
        self, layout_fn: Callable[[DataFrame], DataFrame], notes: Notes | None = None
    ) -> None:
        """Rewrite the same rows in a new physical layout. This does not count as a data change."""
        version, df = self.version, layout_fn(self.read())
        self._publish(
            version,
            notes,
            folders={_serialize_schema(df.schema): self._write(df, self.partition_by)},
        )

    @property
    def _pointer(self) -> Mapping[str, Any]:
        return self._ledger.read(self.version)

    def _scan(self, folders: Folders, schema_json: str) -> DataFrame:
        scans = []
        for write_schema, paths in (folders or {schema_json: []}).items():
            df = self.spark.read.schema(_parse_schema(write_schema)).parquet(
                *((self._data / path).path for path in paths)
            )
            scans.append(
                df
                if write_schema == schema_json
                else align_to_schema(df, _parse_schema(schema_json))
            )
        return union_by_name(scans)

    def _write(self, df: DataFrame, partition_by: str | None) -> list[str]:
        folder = self._data / uuid.uuid4().hex
        if not partition_by:
            df.write.options(**ENCODING).parquet(folder.path, compression=COMPRESSION)
            return [folder.name]
        output_df = df.withColumn(PARTITION, F.expr(partition_by))
        output_df.write.options(**ENCODING).partitionBy(PARTITION).parquet(
            folder.path, compression=COMPRESSION
        )
        return [
            f"{folder.name}/{child.name}"
            for child in folder.children()
            if child.name.startswith(f"{PARTITION}=")
        ]

    def _publish(self, version: int, notes: Notes | None, **updates: Any) -> None:
        previous_manifest = self._ledger.read(version)
        merged_notes = {
            **previous_manifest.get("notes", {}),
            **(notes() if callable(notes) else notes or {}),
        }
        self._ledger.add(
            {**previous_manifest, **updates, "notes": merged_notes}, after=version
        )


def _serialize_schema(schema: StructType) -> str:
    return schema.toNullable().json()


def _parse_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))


def _data_paths(manifest: Mapping[str, Any]) -> set[str]:
    return {path for paths in manifest.get("folders", {}).values() for path in paths}


def _filter_folders(
    manifest: Mapping[str, Any], predicate: Callable[[str], bool]
) -> Folders:
    folders = manifest.get("folders", {})
    return {
        schema: matches
        for schema, paths in folders.items()
        if (matches := list(filter(predicate, paths)))
    }


def _partition_of(path: str) -> str:
    return path.partition("=")[2]


def _is_in_partitions(partitions: Partitions, path: str) -> bool:
    return partitions is None or _partition_of(path) in partitions
