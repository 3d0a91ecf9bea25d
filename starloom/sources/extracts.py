"""The extract archive: a folder with one ``<raw table>.parquet`` for every raw table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import run_concurrently
from starloom.functions.dates import from_micros
from starloom.functions.sql import literal
from starloom.operators.frames import union_by_name
from starloom.session import configure_session
from starloom.sources.catalog import (
    RAW_TABLE_BY_SOURCE,
    SHARED_LOOKUP_TABLE,
    INGESTION_METADATA_EXPRS,
)
from starloom.sources.files import file_stream_reader


class Extracts:
    """Batch and streaming reader for the extract archive. Configures the session on initialization."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def raw_table(self, table_name: str) -> DataFrame:
        """Read a raw table without transforming it."""
        if table_name not in self._opened:
            self._opened[table_name] = self.spark.read.parquet(
                f"{self.folder}/{table_name}.parquet"
            )
        return self._opened[table_name]

    def raw_tables(self, sources: Iterable[str]) -> list[DataFrame]:
        """Return the raw tables for ``sources``, reading their Parquet footers concurrently."""
        return run_concurrently(
            self.spark,
            self.raw_table,
            dict.fromkeys(RAW_TABLE_BY_SOURCE[source] for source in sources),
        )

    def source(self, source: str) -> DataFrame:
        """Return all archived rows for a source, including invalid rows and duplicates."""
        return _filter_by_source(source, self.raw_table(RAW_TABLE_BY_SOURCE[source]))

    def sources(self, sources: Sequence[str]) -> dict[str, DataFrame]:
        """Return a DataFrame for each source, keyed by source name."""
        self.raw_tables(sources)
        return {source: self.source(source) for source in sources}

    def preview(self, source: str, limit: int = 10) -> DataFrame:
        """Return up to ``limit`` arbitrary rows from a source."""
        return self.source(source).limit(limit)

    def stream(self, source: str) -> DataFrame:
        """Read a source as a file stream, adding the source file name and ingestion time."""
        table_name = RAW_TABLE_BY_SOURCE[source]
        # A file stream requires a folder or a glob pattern, and the table may be a single file.
        pattern = f"{self.folder}/{{{table_name}}}.parquet"
        stream_df = (
            file_stream_reader(self.spark)
            .schema(self.raw_table(table_name).schema)
            .parquet(pattern)
        )
        return _filter_by_source(
            source, stream_df.selectExpr("*", *INGESTION_METADATA_EXPRS)
        )

    def times(self, sources: Iterable[str]) -> list[datetime]:
        """Return the distinct extract timestamps in the raw tables for ``sources``, oldest first."""
        micros_expr = "unix_micros(CAST(extracted_at AS timestamp_ltz)) AS micros"
        extract_times_df = union_by_name(
            df.selectExpr(micros_expr) for df in self.raw_tables(sources)
        ).distinct()
        return sorted(from_micros(row.micros) for row in extract_times_df.collect())


def _filter_by_source(source: str, df: DataFrame) -> DataFrame:
    return (
        df.filter(f"source_table = {literal(source)}")
        if RAW_TABLE_BY_SOURCE[source] == SHARED_LOOKUP_TABLE
        else df
    )
