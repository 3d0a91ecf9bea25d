"""Infer the schemas of the source JSON files without ingesting them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.operators.frames import (
    prepend_literal_columns,
    create_literal_df,
    union_by_name,
)
from starloom.sources.catalog import EXTRACT_METADATA_COLUMNS, SOURCES, bronze_name
from starloom.sources.json_lines import NULL_TYPE, column_type, read_lines, widest_type
from starloom.sources.warehouse import Warehouse
from starloom.streaming.ingestion import create_bronze

ENVELOPE_FIELDS = (*EXTRACT_METADATA_COLUMNS, "source_table")
EXPLODE_FIELDS_EXPR = "explode(try_cast(try_parse_json(value) AS map<string, variant>)) AS (column_name, content)"
FIELD_TYPE_EXPR = "lower(substring_index(schema_of_variant(content), '<', 1)) AS kind"


def discover_schemas(
    folder: str, warehouse: Warehouse, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Return the inferred type and non-null count for each source and field, omitting all-null fields.

    All lines of all sources are scanned in a single pass. Missing bronze tables are created empty
    with the inferred schema, which later ingestion starts from.
    """
    spark = warehouse.spark
    group_keys = ["source_table", "column_name"]
    lines_df = union_by_name(
        prepend_literal_columns(
            read_lines(spark, f"{folder}/{source}"), source_table=source
        )
        for source in sources
    )
    type_counts_df = (
        lines_df.selectExpr("source_table", EXPLODE_FIELDS_EXPR)
        .groupBy(*group_keys, F.expr(FIELD_TYPE_EXPR))
        .count()
    )
    has_value = F.col("kind") != NULL_TYPE
    field_stats_df = type_counts_df.groupBy(*group_keys).agg(
        F.collect_set(F.when(has_value, F.col("kind"))),
        F.sum(F.when(has_value, F.col("count"))),
    )
    inferred_fields = [
        (
            source,
            name,
            widest_type([column_type(variant_type) for variant_type in observed_types]),
            count,
        )
        for source, name, observed_types, count in sorted(field_stats_df.collect())
        if observed_types
    ]

    def initialize_bronze(source: str) -> None:
        types = {
            name.lower(): data_type
            for field_source, name, data_type, _ in inferred_fields
            if field_source == source
        }
        create_bronze(warehouse.table(bronze_name(source)), types)

    run_concurrently(spark, initialize_bronze, sources)
    report_df = create_literal_df(
        spark,
        inferred_fields,
        "source_table string, column_name string, data_type string, value_count bigint",
    )
    return report_df.filter(~F.col("column_name").isin(*ENVELOPE_FIELDS))
