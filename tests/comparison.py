"""Helpers to collect Spark results as plain rows and compare them with reference SQL results from DuckDB."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.queries.crosscheck import SqlCatalog


class SqlResults:
    """Results of running the SQL files against one extract archive. Each step is materialized once."""

    def __init__(self, archive: str | Path, catalog: SqlCatalog | None = None) -> None:
        self.catalog = catalog or SqlCatalog()
        self._connection = duckdb.connect()
        self._connection.execute("SET TimeZone = 'UTC'")
        self._built: set[str] = set()
        for table_path in Path(archive).glob("raw_*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            self._connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}", name)

    def query(self, statement: str, *dependencies: str) -> pa.Table:
        """Run a SQL statement against the raw tables and the results named in ``dependencies``."""
        for name in dependencies:
            for step, select_sql in self.catalog.steps(name).items():
                if step not in self._built:
                    self._connection.execute(f"CREATE TABLE {step} AS\n{select_sql}")
                    self._built.add(step)
        return self._connection.sql(statement).to_arrow_table()


def to_sorted_rows(
    result: DataFrame | pa.Table, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, with all timestamps in UTC."""
    table = _to_arrow_table(result)
    values = [
        [_as_utc(value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    ]
    return sorted(
        zip(*values, strict=True),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual_result: DataFrame | pa.Table, expected_result: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match in any order. Only floats are compared with a small tolerance."""
    actual = _to_arrow_table(actual_result)
    expected = _to_arrow_table(expected_result)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    sort_columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    for actual_row, expected_row in zip(
        to_sorted_rows(actual, sort_columns),
        to_sorted_rows(expected, sort_columns),
        strict=True,
    ):
        if actual_row != expected_row:
            mismatches = {
                name: pair
                for name, *pair in zip(
                    sort_columns, actual_row, expected_row, strict=True
                )
                if not _values_match(*pair)
            }
            assert (
                not mismatches
            ), f"{mismatches} in the row that starts {actual_row[:3]}"


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _as_utc(value: object) -> object:
    return value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
