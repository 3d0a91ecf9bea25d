"""Row-level data quality rules: drop invalid rows, report or count violations, or fail the run.

A rule is a named SQL predicate. A row passes only if the predicate is true; null counts as a failure.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.errors import DataQualityError
from starloom.functions.sql import literal
from starloom.operators.frames import add_optimizer_barrier

Rules = Mapping[str, str]
Counts = dict[str, tuple[int, int]]

EXPENSIVE_CAST_TYPES = ("timestamp", "decimal", "double")


def build_column_rules(condition: str, *columns: str) -> dict[str, str]:
    """Build one ``valid_<column>`` rule per column, substituting the column name for ``{0}`` in ``condition``."""
    return {f"valid_{column}": condition.format(column) for column in columns}


def not_null_rules(*columns: str) -> dict[str, str]:
    """Build rules requiring each column to be non-null."""
    return build_column_rules("{0} IS NOT NULL", *columns)


def non_negative_rules(*columns: str) -> dict[str, str]:
    """Build rules requiring each column to be non-null and non-negative."""
    return build_column_rules("{0} >= 0", *columns)


def all_rules_pass_sql(rules: Rules) -> str:
    """Return a SQL predicate that is true when a row passes every rule."""
    return " AND ".join(f"({condition})" for condition in rules.values()) or "true"


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. Supports streaming DataFrames."""
    return _prevent_repeated_casts(df, rules).filter(all_rules_pass_sql(rules))


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, with those rules' names sorted and comma-separated in ``failed_rules``."""
    name_exprs = ", ".join(
        f"if({rules[name]}, NULL, {literal(name)})" for name in sorted(rules)
    )
    invalid_df = _prevent_repeated_casts(df, rules).filter(
        f"({all_rules_pass_sql(rules)}) IS NOT TRUE"
    )
    return invalid_df.selectExpr("*", f"concat_ws(',', {name_exprs}) AS failed_rules")


def rule_counts(df: DataFrame, rules: Rules) -> DataFrame:
    """Return ``rule_name``, ``passed_rows`` and ``failed_rows``, evaluating each rule independently in one pass."""
    count_structs = ", ".join(
        f"struct({literal(name)} AS rule_name, count_if({condition}) AS passed_rows,"
        f" count(*) - count_if({condition}) AS failed_rows)"
        for name, condition in rules.items()
    )
    return df.selectExpr(f"inline(array({count_structs}))")


def enforce_rules(df: DataFrame, rules: Rules, dataset_name: str) -> None:
    """Raise ``DataQualityError`` with a sample invalid row if any row fails a rule."""
    for invalid_row in filter_invalid_rows(df, rules).take(1):
        values = invalid_row.asDict()
        raise DataQualityError(
            f"{dataset_name} fails {values.pop('failed_rules')}: {values}"
        )


class RuleMonitor:
    """Drops invalid rows and collects per-rule pass/fail counts in the job that writes the valid rows.

    Counts cover the rows matching the ``counted`` predicate; ``figures`` defines additional metrics as
    SQL aggregates over all rows. Write ``passing`` without further transformations before reading the
    metrics: Spark guarantees that a retried task is counted once only in a job's final stage.
    """

    def __init__(
        self, df: DataFrame, rules: Rules, counted: str = "true", **figures: str
    ) -> None:
        self._rules = rules
        self._observation = Observation()
        pass_count_exprs = ", ".join(
            f"count_if(({counted}) AND ({condition}))" for condition in rules.values()
        )
        aggregates = {
            "counts": f"array(count_if({counted}), {pass_count_exprs})",
            **figures,
        }
        observed = df.observe(
            self._observation,
            *(F.expr(sql).alias(name) for name, sql in aggregates.items()),
        )
        self.passing = observed.filter(all_rules_pass_sql(rules))

    def counts(self) -> Counts:
        """Return the (passed, failed) row counts for each rule."""
        total, *passed = self.figure("counts")
        return {
            name: (count, total - count)
            for name, count in zip(self._rules, passed, strict=True)
        }

    def figure(self, name: str) -> Any:
        """Return the value of the named observed metric."""
        return self._observation.get[name]


def _prevent_repeated_casts(df: DataFrame, rules: Rules) -> DataFrame:
    """Prevent the optimizer from inlining an expensive cast into every rule that references its column.

    Rules on id and string columns are unaffected, so they can still be pushed down to the file scan.
    """
    referenced = set(re.findall(r"\w+", " ".join(rules.values())))
    return add_optimizer_barrier(
        df,
        [
            name
            for name, dtype in df.dtypes
            if name in referenced and dtype.startswith(EXPENSIVE_CAST_TYPES)
        ],
    )
