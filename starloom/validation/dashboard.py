"""Reconcile the published dashboard datasets with their source marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.sql import literal
from starloom.marts.aggregates import MONTHLY
from starloom.marts.measures import AMOUNTS, SUMS
from starloom.marts.order_lines import ORDER_LINES
from starloom.operators.frames import (
    Tables,
    combine_totals,
    prepend_literal_columns,
    union_by_name,
)

KPIS = "report_kpi_summary"
NON_EMPTY_REPORTS = (
    "report_monthly_trend",
    "report_top_products",
    "report_territories",
    "report_top_segments",
)


def reconcile_dashboard(tables: Tables) -> DataFrame:
    """Check that the KPIs match the marts and that the main chart datasets are not empty.

    Return one row per ``dataset`` and ``figure``, with the ``actual`` and ``expected`` values as strings.
    """
    metrics = (*AMOUNTS, "customer_count")
    totals_df = combine_totals(
        tables[KPIS].selectExpr(*metrics),
        tables[MONTHLY.name].selectExpr(
            *(f"{SUMS[name]} AS expected_{name}" for name in AMOUNTS)
        ),
        tables[ORDER_LINES].selectExpr(
            "count(DISTINCT customer_id) AS expected_customer_count"
        ),
    )
    comparisons = ", ".join(
        f"struct({literal(name)} AS figure, string({name}) AS actual, string(expected_{name}) AS expected,"
        f" {name} <=> expected_{name} AS passed)"
        for name in metrics
    )
    row_counts = (
        prepend_literal_columns(
            tables[name].selectExpr(
                "string(count(*)) AS actual",
                "'at least 1' AS expected",
                "count(*) > 0 AS passed",
            ),
            dataset=name,
            figure="row_count",
        )
        for name in NON_EMPTY_REPORTS
    )
    return union_by_name(
        [
            prepend_literal_columns(
                totals_df.selectExpr(f"inline(array({comparisons}))"), dataset=KPIS
            ),
            *row_counts,
        ]
    )
