"""Post-load validation checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import run_concurrently
from starloom.operators.expectations import enforce_rules
from starloom.operators.frames import Tables, create_literal_df
from starloom.validation import marts, star_schema

STAR_SCHEMA_CHECKS = {
    "check_gold_uniqueness": star_schema.unique_keys,
    "check_version_overlap": star_schema.version_overlaps,
    "check_fact_resolution": star_schema.key_resolution,
    "check_fact_measures": star_schema.fact_measures,
    "check_fact_row_count": star_schema.fact_row_count,
}
MART_CHECKS = {
    "check_order_line_mart": marts.order_line_totals,
    "check_mart_totals": marts.aggregate_totals,
    "check_mart_rates": marts.rate_formulas,
    "check_display_fields": marts.display_fields,
}
# The fact table drops some source lines by design, so this check may fail on a correct warehouse.
ADVISORY_CHECKS = ("check_fact_row_count",)


def validate(spark: SparkSession, warehouse: Tables) -> DataFrame:
    """Validate the star schema, then the downstream marts, and return one result row per check.

    The checks are read-only, and a failed check does not stop the others.
    """

    def run_check(check: Callable[[Tables], DataFrame]) -> tuple[int, int]:
        return tuple(
            check(warehouse)
            .selectExpr("count(*)", "count_if(passed IS NOT TRUE)")
            .first()
        )

    counts_by_check = {}
    for checks in (STAR_SCHEMA_CHECKS, MART_CHECKS):
        counts_by_check.update(
            zip(
                checks, run_concurrently(spark, run_check, checks.values()), strict=True
            )
        )
    return create_literal_df(
        spark,
        [
            (name, check_no, total, failed, failed == 0)
            for check_no, (name, (total, failed)) in enumerate(
                counts_by_check.items(), 1
            )
        ],
        "check_name string, check_no int, result_rows bigint, failed_rows bigint, passed boolean",
    )


def require_passed(results_df: DataFrame) -> None:
    """Raise an error unless every non-advisory check has passed."""
    required_checks_df = results_df.filter(
        ~results_df["check_name"].isin(*ADVISORY_CHECKS)
    )
    enforce_rules(required_checks_df, {"its checklist": "passed"}, "The warehouse")
