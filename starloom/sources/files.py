"""Utilities for landing folders and small metadata files on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default, Spark skips files a week older than the newest it has seen; late files must still be ingested.
NO_FILE_AGE_LIMIT = "36500d"


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader. By default, each micro-batch reads all new files."""
    reader = spark.readStream.options(
        maxFileAge=NO_FILE_AGE_LIMIT, recursiveFileLookup=True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class Location:
    """A file or folder accessed through the Hadoop FileSystem API. Supports local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rsplit("/", 1)[-1]

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this location."""
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[Location]:
        """List this folder's immediate children, or return an empty list if it does not exist."""
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else ()
        )
        return [
            self / name
            for name in sorted(status.getPath().getName() for status in statuses)
        ]

    def create_temporary(self) -> None:
        """Create this folder, which must not already exist, and mark it for deletion on application exit."""
        self._create_folder()
        self._file_system.deleteOnExit(self._hadoop_path)

    @contextmanager
    def created_for_block(self) -> Iterator[str]:
        """Create this folder, which must not already exist, and delete it on context exit."""
        self._create_folder()
        try:
            yield self.path
        finally:
            self._file_system.delete(self._hadoop_path, True)

    def _create_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self.name)

    def rename(self, name: str) -> None:
        """Rename this file within its folder. The target must not already exist."""
        target = Location(self.spark, self.path.removesuffix(self.name) + name)
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"{target.path} was written by another run")


class CommitLog:
    """A folder of JSON commit records, versioned from 1. Adding a record atomically commits a write."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._known = 0
        self._records: dict[int, dict[str, Any]] = {}

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:08d}.json"

    def latest(self) -> int:
        """Return the latest version, or 0 if the log is empty. Uses exponential search to avoid listing the folder."""
        version, step = self._known, 1
        while step:
            if self._file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known = version
        return version

    def read(self, version: int) -> dict[str, Any]:
        """Return the commit record for ``version``; version 0 is empty."""
        if version and version not in self._records:
            self._records[version] = json.loads(self._file(version).read_text())
        return self._records.get(version, {})

    def add(self, record: dict[str, Any], after: int) -> None:
        """Commit ``record`` as version ``after + 1`` unless it is unchanged; fail if another writer committed first."""
        payload = json.dumps(record, indent=1, default=datetime.isoformat)
        if json.loads(payload) != self.read(after):
            self._file(after + 1).create_text(payload)
            self._records[after + 1] = json.loads(payload)
            self._known = after + 1
