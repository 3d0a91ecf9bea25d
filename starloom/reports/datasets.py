"""The fourteen datasets behind the executive dashboard."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starloom.marts.aggregates import MONTHLY, PRODUCTS, SEGMENTS, TERRITORIES
from starloom.marts.measures import (
    AMOUNTS,
    COMPARABLE_DISCOUNT_RATE,
    MART_COUNTS,
    RATES,
    aggregate_measures,
)
from starloom.marts.order_lines import ORDER_LINES
from starloom.operators.frames import Tables, combine_totals
from starloom.operators.ranking import rank_rows, top_n

VOLUME_MEASURES = (*AMOUNTS, "order_quantity", "order_count")
REPORT_MEASURES = (*VOLUME_MEASURES, "customer_count", *RATES)
DISCOUNT_MEASURES = (
    "gross_sales_amount",
    "discount_amount",
    "net_sales_amount",
    "discount_rate",
)
MONTH = (
    *MONTHLY.keys,
    "make_date(order_year, order_month, 1) AS order_month_start_date",
)
SUMMED_CUSTOMERS = MART_COUNTS["customer_count"]

BY_SALES = "net_sales_amount DESC"
BY_DISCOUNT_RATE = f"{COMPARABLE_DISCOUNT_RATE} DESC"
PRODUCT_TIE_BREAK = (
    "product_id",
    *(key for key in PRODUCTS.keys if key != "product_id"),
)


def kpi_summary(marts: Tables) -> DataFrame:
    """Return the KPI totals as one row. Customers are counted from order lines, as monthly counts are non-additive."""
    totals = aggregate_measures(marts[MONTHLY.name], [], [*VOLUME_MEASURES, *RATES])
    return combine_totals(
        totals, aggregate_measures(marts[ORDER_LINES], [], ["customer_count"])
    ).selectExpr(*REPORT_MEASURES)


def monthly_trend(marts: Tables) -> DataFrame:
    """Return all report measures by month."""
    return (
        marts[MONTHLY.name]
        .selectExpr(*MONTH, *REPORT_MEASURES)
        .orderBy("order_year", "order_month")
    )


def yearly_summary(marts: Tables) -> DataFrame:
    """Return sales, orders and rates by year."""
    return aggregate_measures(
        marts[MONTHLY.name], ["order_year"], [*VOLUME_MEASURES, *RATES]
    ).orderBy("order_year")


def discount_impact(marts: Tables) -> DataFrame:
    """Return gross sales, discounts, net sales and discount rate by month."""
    return (
        marts[MONTHLY.name]
        .selectExpr(*MONTH, *DISCOUNT_MEASURES)
        .orderBy("order_year", "order_month")
    )


def categories(marts: Tables) -> DataFrame:
    """Rank product categories by net sales."""
    return _product_ranking(marts, ["product_category_name"])


def subcategories(marts: Tables) -> DataFrame:
    """Rank product subcategories by net sales."""
    return _product_ranking(
        marts, ["product_category_name", "product_subcategory_name"]
    )


def top_products(marts: Tables, count: int = 25) -> DataFrame:
    """Return the top ``count`` products by net sales."""
    return top_n(
        marts[PRODUCTS.name].selectExpr(*PRODUCTS.keys, *REPORT_MEASURES),
        [BY_SALES, *PRODUCT_TIE_BREAK],
        count,
    )


def top_discount_products(
    marts: Tables, count: int = 25, min_orders: int = 10
) -> DataFrame:
    """Return the top ``count`` products by discount rate among those with at least ``min_orders`` orders."""
    eligible_df = marts[PRODUCTS.name].filter(f"order_count >= {min_orders:d}")
    return top_n(
        eligible_df, [BY_DISCOUNT_RATE, BY_SALES, *PRODUCT_TIE_BREAK], count
    ).selectExpr(
        "place",
        "product_category_name",
        "product_subcategory_name",
        "product_id",
        "product_name",
        *AMOUNTS,
        "order_count",
        "discount_rate",
    )


def territory_groups(marts: Tables) -> DataFrame:
    """Rank territory groups by net sales."""
    return _ranking(
        marts[TERRITORIES.name],
        ["territory_group"],
        territory_customer_count_sum=SUMMED_CUSTOMERS,
    )


def territories(marts: Tables) -> DataFrame:
    """Rank territories by net sales."""
    return rank_rows(
        marts[TERRITORIES.name].selectExpr(*TERRITORIES.keys, *REPORT_MEASURES),
        [BY_SALES],
    )


def territory_discounts(marts: Tables) -> DataFrame:
    """Rank territories by discount rate; those without gross sales sort last."""
    label_cols = (key for key in TERRITORIES.keys if key != "territory_id")
    return rank_rows(
        marts[TERRITORIES.name].selectExpr(*label_cols, *DISCOUNT_MEASURES),
        [BY_DISCOUNT_RATE, BY_SALES],
    )


def income_segments(marts: Tables) -> DataFrame:
    """Rank customer income bands by net sales."""
    return _segment_ranking(marts, ["yearly_income"])


def education_occupation(marts: Tables) -> DataFrame:
    """Rank combinations of education and occupation by net sales."""
    return _segment_ranking(marts, ["education", "occupation"])


def top_segments(marts: Tables, count: int = 50) -> DataFrame:
    """Return the top ``count`` demographic segments by net sales."""
    return top_n(
        marts[SEGMENTS.name].selectExpr(*SEGMENTS.keys, *REPORT_MEASURES),
        [BY_SALES, *SEGMENTS.keys],
        count,
    )


def _product_ranking(marts: Tables, group_cols: Sequence[str]) -> DataFrame:
    """Rank product groups by net sales, with a distinct product count.

    Measures and ``product_id`` are split into separate rows so that, after partial aggregation,
    each task shuffles one total per group instead of one per product.
    """
    exploded_df = marts[PRODUCTS.name].selectExpr(
        "*", "explode(array(true, false)) AS summed"
    )
    measure_exprs = (
        f"if(summed, {measure}, NULL) AS {measure}" for measure in VOLUME_MEASURES
    )
    split_df = exploded_df.selectExpr(
        *group_cols, "if(summed, NULL, product_id) AS product_id", *measure_exprs
    )
    return _ranking(split_df, group_cols, product_count="count(DISTINCT product_id)")


def _segment_ranking(marts: Tables, group_cols: Sequence[str]) -> DataFrame:
    return _ranking(
        marts[SEGMENTS.name], group_cols, segment_customer_count_sum=SUMMED_CUSTOMERS
    )


def _ranking(df: DataFrame, group_cols: Sequence[str], **counts: str) -> DataFrame:
    return rank_rows(
        aggregate_measures(
            df, group_cols, [*VOLUME_MEASURES, *counts, *RATES], **counts
        ),
        [BY_SALES],
    )


DATASETS: dict[str, Callable[[Tables], DataFrame]] = {
    "report_kpi_summary": kpi_summary,
    "report_monthly_trend": monthly_trend,
    "report_yearly_summary": yearly_summary,
    "report_discount_impact": discount_impact,
    "report_categories": categories,
    "report_subcategories": subcategories,
    "report_top_products": top_products,
    "report_top_discount_products": top_discount_products,
    "report_territory_groups": territory_groups,
    "report_territories": territories,
    "report_territory_discounts": territory_discounts,
    "report_income_segments": income_segments,
    "report_education_occupation": education_occupation,
    "report_top_segments": top_segments,
}
