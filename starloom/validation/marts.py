"""Validation checks for the five marts. Every result row has a ``passed`` flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.display import UNKNOWN
from starloom.functions.sql import literal
from starloom.gold.fact import FACT, GRAIN
from starloom.marts.aggregates import (
    AGGREGATE_MARTS,
    MONTHLY,
    PRODUCTS,
    SEGMENTS,
    TERRITORIES,
)
from starloom.marts.curated import PRODUCT_LABELS, TERRITORY_LABELS
from starloom.marts.measures import RATES, RATIOS, SUMS, aggregate_measures
from starloom.marts.order_lines import AMOUNT_NAMES, ORDER_LINES
from starloom.operators.frames import (
    Tables,
    combine_totals,
    prepend_literal_columns,
    union_by_name,
)
from starloom.operators.uniqueness import find_duplicate_keys

RELATIVE_TOLERANCE = 1e-9
RECONCILED_MEASURES = (
    "gross_sales_amount",
    "net_sales_amount",
    "discount_amount",
    "order_quantity",
)

# Label columns required by the dashboard.
MART_LABELS = {
    MONTHLY.name: MONTHLY.keys,
    PRODUCTS.name: PRODUCT_LABELS,
    TERRITORIES.name: TERRITORY_LABELS,
    SEGMENTS.name: SEGMENTS.keys,
}
LINE_LABELS = ("customer_name", "promotion_description", "order_date")
REQUIRED_LABELS = {**MART_LABELS, ORDER_LINES: sum(MART_LABELS.values(), LINE_LABELS)}


def order_line_totals(tables: Tables) -> DataFrame:
    """Check that the order-line mart matches the fact table's row count, grain and totals."""
    totals_df = combine_totals(
        _compute_totals(tables[ORDER_LINES]),
        _compute_totals(
            tables[FACT].withColumnsRenamed(AMOUNT_NAMES), prefix="expected_"
        ),
        find_duplicate_keys(tables[ORDER_LINES], GRAIN).selectExpr(
            "count(*) AS duplicate_bi_grains"
        ),
    )
    return totals_df.selectExpr(
        "expected_order_line_count AS fact_rows",
        "order_line_count AS bi_rows",
        "order_line_count - expected_order_line_count AS row_count_delta",
        "duplicate_bi_grains",
        *SUMS,
        *_build_delta_exprs(RECONCILED_MEASURES),
        f"duplicate_bi_grains = 0 AND {_build_totals_match_expr()} AS passed",
    )


def aggregate_totals(tables: Tables) -> DataFrame:
    """Check that each aggregate mart's totals match the order-line mart."""
    actual_df = union_by_name(
        prepend_literal_columns(_compute_totals(tables[name]), table_name=name)
        for name in AGGREGATE_MARTS
    )
    expected_df = _compute_totals(tables[ORDER_LINES], prefix="expected_").selectExpr(
        "*", f"explode(array({', '.join(map(literal, AGGREGATE_MARTS))})) AS table_name"
    )
    return actual_df.join(expected_df, "table_name").selectExpr(
        "table_name",
        "mart_rows",
        *SUMS,
        "order_line_count",
        *_build_delta_exprs([*RECONCILED_MEASURES, "order_line_count"]),
        f"{_build_totals_match_expr()} AS passed",
    )


def rate_formulas(tables: Tables) -> DataFrame:
    """Check that each aggregate row's rates match those recomputed from its totals, including null results."""

    def build_rate_match_expr(rate: str, formula: str) -> str:
        return f"coalesce(abs({rate} - {formula}) <= {RELATIVE_TOLERANCE} * abs({formula}), {rate} <=> {formula})"

    rates_match_expr = " AND ".join(
        build_rate_match_expr(rate, RATIOS[rate]) for rate in RATES
    )
    results_df = union_by_name(
        tables[name].selectExpr(
            f"{literal(name)} AS table_name",
            "count(*) AS mart_rows",
            "count_if(gross_sales_amount = 0) AS zero_gross_rows",
            f"count_if(NOT ({rates_match_expr})) AS invalid_rate_rows",
        )
        for name in AGGREGATE_MARTS
    )
    return results_df.selectExpr("*", "invalid_rate_rows = 0 AS passed")


def display_fields(tables: Tables) -> DataFrame:
    """Check the required label columns for nulls and count their unknown values, scanning each mart once."""

    def profile_labels(name: str, columns: Sequence[str]) -> DataFrame:
        struct_exprs = ", ".join(
            f"struct({literal(column)} AS column_name, count(*) AS row_count, count_if({column} IS NULL) AS null_count,"
            f" count_if(CAST({column} AS string) = {literal(UNKNOWN)}) AS unknown_count)"
            for column in columns
        )
        return prepend_literal_columns(
            tables[name].selectExpr(f"inline(array({struct_exprs}))"), table_name=name
        )

    results_df = union_by_name(
        profile_labels(name, columns) for name, columns in REQUIRED_LABELS.items()
    )
    return results_df.selectExpr("*", "null_count = 0 AS passed")


def _compute_totals(df: DataFrame, prefix: str = "") -> DataFrame:
    totals_df = aggregate_measures(
        df, [], ["mart_rows", *SUMS, "order_line_count"], mart_rows="count(*)"
    )
    return totals_df.selectExpr(
        *(f"coalesce({name}, 0) AS {prefix}{name}" for name in totals_df.columns)
    )


def _build_delta_exprs(measures: Sequence[str]) -> list[str]:
    return [f"{name} - expected_{name} AS {name}_delta" for name in measures]


def _build_totals_match_expr() -> str:
    return " AND ".join(
        f"{name} = expected_{name}"
        for name in (*RECONCILED_MEASURES, "order_line_count")
    )
