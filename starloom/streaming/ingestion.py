"""Ingest every incoming JSON line into the bronze layer, unfiltered, with its source file and ingestion time."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starloom.errors import DataQualityError
from starloom.functions.sql import quoted
from starloom.operators.frames import union_by_name
from starloom.sources.catalog import INGESTION_METADATA_EXPRS
from starloom.sources.files import file_stream_reader
from starloom.sources.json_lines import (
    NOT_BLANK,
    UNPARSED,
    FieldTypes,
    parse_lines,
    profile_lines,
    read_lines,
)
from starloom.sources.table import Table
from starloom.streaming.runner import process_available_batches

# Columns that every bronze table has in addition to the source fields.
BRONZE_METADATA_COLUMNS = {
    UNPARSED: "string",
    "ingest_run": "int",
    "source_file_name": "string",
    "ingestion_time": "timestamp",
}
# Coalesce JSON inputs below this size to avoid writing many small bronze files.
MIN_BYTES_PER_FILE = 2 * 1024 * 1024


class IngestCounts(NamedTuple):
    """Counts of source lines, bronze rows, and bronze rows that have both a source file and an ingestion time."""

    count_src: int
    count_tgt: int
    rows_with_lineage: int

    @property
    def passed(self) -> bool:
        """Whether the source line count equals the bronze row count."""
        return self.count_src == self.count_tgt


def stored_types(bronze: Table) -> FieldTypes:
    """Return the source column types inferred so far, excluding bronze metadata columns."""
    return {
        field.name: field.dataType.simpleString()
        for field in bronze.schema
        if field.name not in BRONZE_METADATA_COLUMNS
    }


def ingest(
    folder: str, bronze: Table, run_no: int = 1, files_per_batch: int | None = None
) -> None:
    """Append the lines of the files that have arrived in ``folder`` since the last call.

    No schema is declared. Each micro-batch's schema is inferred and merged with the table schema,
    so new fields and wider types take effect in the batch that introduces them, without
    reprocessing earlier files.
    """

    def append_batch(batch_df: DataFrame, progress: dict[str, int]) -> None:
        profile = profile_lines(batch_df)
        coalesced_df = batch_df.coalesce(
            1 + profile.size_in_bytes // MIN_BYTES_PER_FILE
        )
        bronze.append(
            parse_lines(coalesced_df, profile.types, known=stored_types(bronze)),
            progress,
        )

    lines_df = file_stream_reader(bronze.spark, files_per_batch).text(folder)
    with_metadata_df = lines_df.selectExpr(
        "value", f"{run_no:d} AS ingest_run", *INGESTION_METADATA_EXPRS
    )
    process_available_batches(with_metadata_df.filter(NOT_BLANK), bronze, append_batch)
    create_bronze(bronze, {})


def verify_counts(folder: str, bronze: Table, enforce: bool = True) -> IngestCounts:
    """Reconcile the line count of ``folder`` with the row count of ``bronze``; raise on a mismatch if ``enforce``.

    Source lines are recounted independently of the stream checkpoint, to detect files that were
    skipped, loaded twice, modified or deleted.
    """
    count_inputs = [
        read_lines(bronze.spark, folder).selectExpr("true AS in_file"),
        bronze.read().selectExpr(
            "source_file_name IS NOT NULL AND ingestion_time IS NOT NULL AS traced"
        ),
    ]
    counts = IngestCounts(
        *union_by_name(count_inputs)
        .selectExpr("count(in_file)", "count(traced)", "count_if(traced)")
        .first()
    )
    if enforce and not counts.passed:
        raise DataQualityError(
            f"{bronze.name} has {counts.count_tgt} rows for {counts.count_src} source lines"
        )
    return counts


def create_bronze(bronze: Table, types: FieldTypes) -> None:
    """Create an empty bronze table with the given source columns if it does not exist."""
    if not bronze.exists():
        schema_ddl = ", ".join(
            f"{quoted(name)} {data_type}"
            for name, data_type in (types | BRONZE_METADATA_COLUMNS).items()
        )
        bronze.create(StructType.fromDDL(schema_ddl))
