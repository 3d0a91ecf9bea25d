"""Self-service metrics: aggregate named measures by named business dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.errors import validate_names
from starloom.functions.sql import literal
from starloom.marts.aggregates import MONTHLY, PRODUCTS, SEGMENTS, TERRITORIES
from starloom.marts.measures import (
    LINE_COUNTS,
    MEASURES,
    NAMED_FILTERS,
    SUMS,
    aggregate_measures,
    aggregate_prepartitioned,
)
from starloom.marts.order_lines import ORDER_LINES
from starloom.operators.frames import Tables, union_by_name
from starloom.operators.placement import find_hot_keys

BUSINESS_MEASURES = tuple(name for name in MEASURES if name != "order_line_count")

# 'month' is the order date as yyyy-MM; the other dimensions are columns of the order-line mart.
MONTH = "date_format(order_date, 'yyyy-MM') AS month"
BUSINESS_DIMENSIONS = (
    "month",
    "product_category_name",
    "product_subcategory_name",
    "product_name",
    "territory_group",
    "territory_name",
    "territory_country_region_code",
    "yearly_income",
    "education",
    "occupation",
)

# The top-level dimension of each aggregate mart.
HEADLINE_LABELS = {
    "order_year": MONTHLY,
    "product_category_name": PRODUCTS,
    "territory_group": TERRITORIES,
    "yearly_income": SEGMENTS,
}
MEMBER = ["dimension", "member"]


def measures_by_dimension(
    marts: Tables,
    measures: Sequence[str] = BUSINESS_MEASURES,
    dimensions: Sequence[str] = BUSINESS_DIMENSIONS,
    only: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measures`` over the order lines for every member of each of the ``dimensions``.

    ``only`` lists named filters, such as 'discounted', to apply before aggregating.
    """
    validate_names(dimensions, BUSINESS_DIMENSIONS, "dimensions")
    validate_names(only, NAMED_FILTERS, "filters")
    lines_df = marts[ORDER_LINES].selectExpr("*", MONTH)
    for filter_name in only:
        lines_df = lines_df.filter(NAMED_FILTERS[filter_name])
    return _aggregate_by_member(lines_df, dimensions, measures)


def compare_summed_and_distinct_counts(marts: Tables) -> DataFrame:
    """Compare order and customer counts summed from the aggregate marts with the true distinct counts."""
    count_measures = ["order_count", "customer_count"]
    mart_counts_df = union_by_name(
        _unpivot_dimensions(marts[mart.name], [label]).selectExpr(
            *MEMBER, *count_measures
        )
        for label, mart in HEADLINE_LABELS.items()
    )
    summed_df = aggregate_measures(mart_counts_df, MEMBER, count_measures).alias(
        "summed"
    )
    distinct_df = _aggregate_by_member(
        marts[ORDER_LINES], list(HEADLINE_LABELS), count_measures
    ).alias("distinct")
    count_exprs = (
        f"`{alias}`.{name} AS {alias}_{name}"
        for name in count_measures
        for alias in ("summed", "distinct")
    )
    return summed_df.join(distinct_df, MEMBER).selectExpr(*MEMBER, *count_exprs)


def _aggregate_by_member(
    lines_df: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate by dimension member, partitioning by customer first to avoid shuffling the unpivoted rows.

    Non-product dimensions are order-level, so they are pre-aggregated to count each order once.
    They have low cardinality, so their amounts are summed map-side and bypass the customer shuffle.
    """
    hot_customers = find_hot_keys(lines_df, "customer_id")
    partitioned_df = hot_customers.placed(lines_df, "sales_order_id")
    line_dims = [name for name in dict.fromkeys(dimensions) if name in PRODUCTS.keys]
    order_dims = [
        name for name in dict.fromkeys(dimensions) if name not in PRODUCTS.keys
    ]
    results = (
        [
            aggregate_prepartitioned(
                _unpivot_dimensions(partitioned_df, line_dims),
                MEMBER,
                measures,
                hot_customers,
            )
        ]
        if line_dims
        else []
    )
    if order_dims:
        orders_df = aggregate_measures(
            partitioned_df,
            [*hot_customers.keys, *order_dims],
            [*SUMS, "order_line_count", "order_count"],
        )
        totals = [
            aggregate_prepartitioned(
                _unpivot_dimensions(orders_df, order_dims),
                MEMBER,
                [*LINE_COUNTS],
                hot_customers,
            )
        ]
        if any(name not in LINE_COUNTS for name in measures):
            totals.append(
                aggregate_measures(
                    _unpivot_dimensions(lines_df, order_dims), MEMBER, [*SUMS]
                )
            )
        results.append(aggregate_measures(union_by_name(totals), MEMBER, measures))
    return union_by_name(results)


def _unpivot_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(
        f"{literal(name)}, CAST({name} AS string)" for name in dimensions
    )
    return df.selectExpr(
        "*", f"stack({len(dimensions)}, {stack_args}) AS (dimension, member)"
    )
