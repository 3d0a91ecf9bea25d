"""Sales measure definitions shared by marts, reports and self-service queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.errors import validate_names
from starloom.functions.display import safe_divide
from starloom.operators.placement import HotKeys

# Widen the decimals before summing to avoid overflow.
SUMS = {
    "net_sales_amount": "sum(CAST(net_sales_amount AS decimal(38,4)))",
    "gross_sales_amount": "sum(CAST(gross_sales_amount AS decimal(38,4)))",
    "discount_amount": "sum(CAST(discount_amount AS decimal(38,6)))",
    "order_quantity": "sum(order_quantity)",
}
# These counts are exact on order lines. Rolling up an aggregate mart can only sum its counts,
# so an order or customer is counted once for every mart row it appears in.
LINE_COUNTS = {
    "order_line_count": "count(*)",
    "order_count": "count(DISTINCT sales_order_id)",
    "customer_count": "count(DISTINCT customer_id)",
}
MART_COUNTS = {name: f"sum({name})" for name in LINE_COUNTS}
# Ratios divide one total by another; they are never averages of ratios.
RATIO_TERMS = {
    "average_order_value": ("net_sales_amount", "order_count"),
    "discount_rate": ("discount_amount", "gross_sales_amount"),
    "average_selling_price": ("net_sales_amount", "order_quantity"),
}
RATIOS = {name: safe_divide(*terms) for name, terms in RATIO_TERMS.items()}

MEASURES = (*SUMS, *LINE_COUNTS, *RATIOS)
AMOUNTS = ("net_sales_amount", "gross_sales_amount", "discount_amount")
RATES = ("average_order_value", "discount_rate")

# Round rates to six decimal places so that floating-point error does not affect comparisons.
COMPARABLE_DISCOUNT_RATE = "round(discount_rate, 6)"
NAMED_FILTERS = {
    "discounted": "discount_amount > 0",
    "high_discount": f"{COMPARABLE_DISCOUNT_RATE} >= 0.15",
    "paid": "gross_sales_amount > 0",
}


def aggregate_measures(
    df: DataFrame, by: Sequence[str], measures: Sequence[str], **custom_aggs: str
) -> DataFrame:
    """Compute ``measures`` grouped by the ``by`` columns, over order lines or an aggregate mart.

    ``custom_aggs`` adds or overrides measures as SQL aggregates. An empty ``by`` returns exactly one row.
    """
    agg_exprs = (
        SUMS
        | (LINE_COUNTS if "sales_order_id" in df.columns else MART_COUNTS)
        | custom_aggs
    )
    validate_names(measures, [*agg_exprs, *RATIOS], "measures")
    base_measures = dict.fromkeys(
        term for name in measures for term in RATIO_TERMS.get(name, [name])
    )
    grouped = df.groupBy(*by).agg(
        *(F.expr(f"{agg_exprs[name]} AS {name}") for name in base_measures)
    )
    return grouped.selectExpr(
        *by, *(f"{RATIOS.get(name, name)} AS {name}" for name in measures)
    )


def aggregate_prepartitioned(
    lines: DataFrame, by: Sequence[str], measures: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Like ``aggregate_measures``, for lines partitioned by customer via ``hot_keys`` with each order co-located.

    An order has one customer, so both are counted within their partition and each task shuffles one row
    per group. Only hot customers span partitions, so their ids are shuffled for a distinct count.
    """
    partial_aggs = aggregate_measures(
        lines, [*by, *hot_keys.keys], [*SUMS, "order_line_count", "order_count"]
    )
    is_hot = hot_keys.condition
    count_expr = f"count(if({is_hot}, NULL, customer_id)) + count(DISTINCT if({is_hot}, customer_id, NULL))"
    return aggregate_measures(
        partial_aggs,
        by,
        measures,
        customer_count=count_expr if hot_keys.pieces else "count(customer_id)",
    )
