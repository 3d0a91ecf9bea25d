"""Silver data quality reports: rule metrics, rejected rows and duplicate business keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.expectations import filter_invalid_rows, rule_counts
from starloom.operators.frames import Tables, prepend_literal_columns, union_by_name
from starloom.operators.uniqueness import profile_keys
from starloom.silver.cleaning import SilverTable
from starloom.silver.tables import SILVER_TABLES

QUARANTINE = "quarantine"


def compute_rule_metrics(sources: Tables) -> DataFrame:
    """Count passing and failing rows for each rule of each silver table."""
    return union_by_name(
        prepend_literal_columns(
            rule_counts(table.convert(sources[table.source]), table.rules),
            table_name=name,
        )
        for name, table in SILVER_TABLES.items()
    )


def rejected_rows(sources: Tables) -> DataFrame:
    """Return every row that fails validation, with its failed rules and its raw values as JSON."""
    return union_by_name(
        _rejected_rows_for_table(table, sources[table.source])
        for table in SILVER_TABLES.values()
    )


def profile_business_keys(tables: Tables) -> DataFrame:
    """Report duplicate business key counts for each silver table."""
    profiles_df = union_by_name(
        prepend_literal_columns(profile_keys(tables[name], table.key), table_name=name)
        for name, table in SILVER_TABLES.items()
    )
    return profiles_df.selectExpr(
        "* EXCEPT (checked_rows)", "duplicate_keys = 0 AS is_unique"
    )


def _rejected_rows_for_table(table: SilverTable, raw_df: DataFrame) -> DataFrame:
    with_raw_row_df = raw_df.selectExpr("*", "struct(*) AS raw_row")
    invalid_df = filter_invalid_rows(
        table.convert(with_raw_row_df, raw_row=dict(with_raw_row_df.dtypes)["raw_row"]),
        table.rules,
    )
    rejected_df = invalid_df.selectExpr(
        "record_no", "extracted_at", "failed_rules", "to_json(raw_row) AS raw_values"
    )
    return prepend_literal_columns(rejected_df, table_name=table.name)
