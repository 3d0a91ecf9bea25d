"""Ad hoc analytical reports that the dashboard does not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.display import text_or_default, safe_divide
from starloom.gold.dimensions import PRODUCT
from starloom.marts.aggregates import MONTHLY, PRODUCTS, SEGMENTS, TERRITORIES
from starloom.marts.curated import PRODUCT_LABELS, TERRITORY_LABELS, TOTALS
from starloom.marts.measures import AMOUNTS, NAMED_FILTERS, aggregate_measures
from starloom.marts.order_lines import ORDER_LINES
from starloom.operators.frames import Tables
from starloom.operators.history import IS_CURRENT
from starloom.operators.joins import join_lookup
from starloom.operators.ranking import rank_rows, top_n
from starloom.reports.datasets import BY_DISCOUNT_RATE, BY_SALES, PRODUCT_TIE_BREAK

BY_DISCOUNT = (BY_DISCOUNT_RATE, "discount_amount DESC")
PROMOTION_LABELS = ("promotion_description", "promotion_type", "promotion_category")
PRODUCT_REPORT_COLUMNS = (
    *PRODUCT_LABELS,
    *AMOUNTS,
    "discount_rate",
    "order_quantity",
    "order_count",
)


def sales_by_customer_profile(marts: Tables) -> DataFrame:
    """Rank combinations of income, education and occupation by net sales."""
    return rank_rows(
        aggregate_measures(
            marts[SEGMENTS.name], ["yearly_income", "education", "occupation"], TOTALS
        ),
        [BY_SALES],
    )


def most_discounted_products(marts: Tables, limit: int = 25) -> DataFrame:
    """Return the products with the highest discount rates, regardless of order volume."""
    paid_df = marts[PRODUCTS.name].filter(NAMED_FILTERS["paid"])
    return top_n(paid_df, [*BY_DISCOUNT, *PRODUCT_TIE_BREAK], limit).selectExpr(
        "place", *PRODUCT_REPORT_COLUMNS
    )


def most_discounted_territories(marts: Tables) -> DataFrame:
    """Rank territories with paid sales by discount rate, then by discount amount."""
    paid_df = marts[TERRITORIES.name].filter(NAMED_FILTERS["paid"])
    return rank_rows(
        paid_df.selectExpr(*TERRITORY_LABELS, *AMOUNTS, "discount_rate", "order_count"),
        BY_DISCOUNT,
    )


def low_selling_discounted_products(marts: Tables, limit: int = 25) -> DataFrame:
    """Return the highly discounted products with the lowest net sales."""
    discounted_df = marts[PRODUCTS.name].filter(NAMED_FILTERS["high_discount"])
    lowest_sales_df = top_n(
        discounted_df, ["net_sales_amount", *PRODUCT_TIE_BREAK], limit
    )
    return lowest_sales_df.selectExpr("place", "product_id", *PRODUCT_REPORT_COLUMNS)


def selling_prices(marts: Tables) -> DataFrame:
    """Compute net sales per unit for each product category."""
    measures = ["net_sales_amount", "order_quantity", "average_selling_price"]
    return aggregate_measures(marts[PRODUCTS.name], ["product_category_name"], measures)


def discounting_by_promotion(marts: Tables) -> DataFrame:
    """Aggregate discounted order lines by promotion, with separate totals for highly discounted lines."""
    is_high_discount = NAMED_FILTERS["high_discount"]
    high_discount_measures = {
        "high_discount_line_count": f"count_if({is_high_discount})",
        "high_discount_net_sales_amount": f"sum(CAST(if({is_high_discount}, net_sales_amount, 0) AS decimal(38,4)))",
    }
    return aggregate_measures(
        marts[ORDER_LINES].filter(NAMED_FILTERS["discounted"]),
        ["special_offer_id", *PROMOTION_LABELS],
        [
            "order_line_count",
            "order_count",
            *AMOUNTS,
            "discount_rate",
            *high_discount_measures,
        ],
        **high_discount_measures,
    )


def sales_growth(marts: Tables) -> DataFrame:
    """Compute month-over-month and year-over-year net sales growth.

    The window uses range frames over month numbers, so a month without sales yields null rather than
    an earlier month's value. The window holds one row per calendar month.
    """

    def lagged_sales_sql(months: int) -> str:
        frame = f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
        return f"max(net_sales_amount) OVER (ORDER BY order_year * 12 + order_month {frame})"

    def growth_rate_sql(baseline_column: str) -> str:
        return safe_divide(f"net_sales_amount - {baseline_column}", baseline_column)

    comparison_df = marts[MONTHLY.name].selectExpr(
        "order_year",
        "order_month",
        "net_sales_amount",
        f"{lagged_sales_sql(1)} AS previous_month_net_sales",
        f"{lagged_sales_sql(12)} AS previous_year_net_sales",
    )
    return comparison_df.selectExpr(
        "*",
        f"{growth_rate_sql('previous_month_net_sales')} AS month_over_month",
        f"{growth_rate_sql('previous_year_net_sales')} AS year_over_year",
    )


def restated_category_sales(tables: Tables) -> DataFrame:
    """Aggregate yearly sales by the product's category at order time and its current category.

    The marts do not contain the current hierarchy, so this also reads the product dimension.
    """
    current_products_df = tables[PRODUCT.name].filter(IS_CURRENT)
    product_sales_df = aggregate_measures(
        tables[ORDER_LINES].withColumnRenamed("product_category_name", "category_then"),
        ["order_year", "category_then", "product_id"],
        ["order_line_count", "net_sales_amount"],
    )
    current_categories_df = current_products_df.selectExpr(
        "product_id", f"{text_or_default('product_category_name')} AS category_now"
    )
    return aggregate_measures(
        join_lookup(product_sales_df, current_categories_df, ["product_id"]),
        ["order_year", "category_then", "category_now"],
        ["order_line_count", "product_count", "net_sales_amount"],
        product_count="count(*)",
    )
