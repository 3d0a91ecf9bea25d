"""Monthly HyperLogLog sketches, whose distinct counts are mergeable, unlike those of the monthly mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.marts.measures import aggregate_measures

MONTHLY_SKETCHES = "bi_monthly_sketches"

# 2^15 HyperLogLog registers: at most 32 KB per sketch, with a standard error near 0.6%.
SKETCH_PRECISION = 15


def monthly_sketches(
    order_lines: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Compute each month's exact line count and net sales, plus fixed-size customer and order sketches."""
    return aggregate_measures(
        order_lines,
        ["order_year", "order_month"],
        ["order_line_count", "net_sales_amount", "customers", "orders"],
        customers=f"hll_sketch_agg(customer_id, {precision})",
        orders=f"hll_sketch_agg(sales_order_id, {precision})",
    )


def distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up the monthly sketches to estimate distinct customers and orders per month, year and 'all'."""
    periods = "array(format_string('%04d-%02d', order_year, order_month), format_string('%04d', order_year), 'all')"
    return aggregate_measures(
        sketches.withColumn("period", F.expr(f"explode({periods})")),
        ["period"],
        [
            "order_line_count",
            "net_sales_amount",
            "approx_customer_count",
            "approx_order_count",
        ],
        approx_customer_count=_estimate_distinct_sql("customers"),
        approx_order_count=_estimate_distinct_sql("orders"),
    )


def _estimate_distinct_sql(sketch_column: str) -> str:
    """Return SQL estimating the distinct count. The self-union discards the row-order-dependent running estimate."""
    merged = f"hll_union_agg({sketch_column})"
    return f"hll_sketch_estimate(hll_union({merged}, {merged}))"
