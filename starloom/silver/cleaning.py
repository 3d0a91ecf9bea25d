"""Clean raw sources into silver tables. Invalid rows are dropped; duplicates and old versions are kept."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from starloom.functions.sql import quoted
from starloom.operators.conform import conform
from starloom.operators.expectations import (
    RuleMonitor,
    Rules,
    all_rules_pass_sql,
    filter_valid_rows,
)
from starloom.sources.catalog import PROCESSING_TIME_EXPR
from starloom.sources.table import Table

# Table metadata keys: cumulative pass/fail counts per rule, and the min and max extract time of the last append.
RULE_COUNTS = "rule_counts"
EXTRACT_SPAN = "extract_span"

# Trailing columns shared by the silver tables.
COMMON_COLUMNS = {
    "modified_at": "timestamp",
    "row_guid": "string",
    "extracted_at": "timestamp",
    "record_no": "bigint",
    "source_file_name": "string",
    "ingestion_time": "timestamp",
}


@dataclass(frozen=True, eq=False)
class SilverTable:
    """A silver table definition: source, business key, table-specific columns and validation rules.

    ``renamed`` maps raw names to columns where the two differ by more than case and underscores.
    ``decode`` adds columns parsed from other columns. ``partition_by`` is the SQL expression for the storage partition.
    """

    name: str
    source: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    rules: Rules
    renamed: Mapping[str, str] = field(default_factory=dict)
    decode: Callable[[DataFrame], DataFrame] | None = None
    has_row_guid: bool = True
    partition_by: str | None = None

    def convert(self, raw_df: DataFrame, **extra_columns: str) -> DataFrame:
        """Rename and cast columns without filtering. ``extra_columns`` maps additional raw columns to keep to their types."""
        common_columns = {
            name: dtype
            for name, dtype in COMMON_COLUMNS.items()
            if name != "row_guid" or self.has_row_guid
        }
        df = conform(
            raw_df,
            {**self.columns, **extra_columns, **common_columns},
            {"modifieddate": "modified_at", **self.renamed},
        )
        if self.decode:
            df = self.decode(df)
        table_columns = (
            quoted(name) for name in df.columns if name not in common_columns
        )
        return df.selectExpr(*table_columns, *common_columns, PROCESSING_TIME_EXPR)

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the converted rows that pass all rules. Supports streaming DataFrames."""
        return filter_valid_rows(self.convert(raw_df), self.rules)

    def append(
        self, raw_df: DataFrame, target: Table, progress: Mapping[str, Any]
    ) -> None:
        """Append valid rows to ``target``, committing them atomically with ``progress`` and the cumulative rule counts."""
        previous_counts = target.notes.get(RULE_COUNTS, {})
        extract_time_expr = (
            f"if({all_rules_pass_sql(self.rules)}, unix_micros(extracted_at), NULL)"
        )
        span_expr = (
            f"array_compact(array(min({extract_time_expr}), max({extract_time_expr})))"
        )
        monitor = RuleMonitor(self.convert(raw_df), self.rules, span=span_expr)

        def build_metadata() -> dict[str, Any]:
            totals = {}
            for rule, (passed, failed) in monitor.counts().items():
                previous_passed, previous_failed = previous_counts.get(rule, (0, 0))
                totals[rule] = [previous_passed + passed, previous_failed + failed]
            return {
                **progress,
                RULE_COUNTS: totals,
                EXTRACT_SPAN: monitor.figure("span"),
            }

        target.append(monitor.passing, build_metadata, self.partition_by)
