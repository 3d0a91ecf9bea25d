"""Analyst views of the marts: business columns only, without surrogate keys, lineage or customer names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.marts.aggregates import MONTHLY, PRODUCTS, SEGMENTS, TERRITORIES
from starloom.marts.measures import AMOUNTS
from starloom.marts.order_lines import ORDER_LINES
from starloom.operators.frames import Tables

PRODUCT_LABELS = ("product_name", "product_category_name", "product_subcategory_name")
TERRITORY_LABELS = (
    "territory_group",
    "territory_name",
    "territory_country_region_code",
)
TOTALS = (*AMOUNTS, "order_quantity", "order_count", "customer_count")

# Columns exposed to analysts, by mart.
VISIBLE_COLUMNS = {
    ORDER_LINES: (
        "sales_order_id",
        "sales_order_detail_id",
        "sales_order_number",
        "order_date",
        *MONTHLY.keys,
        "customer_id",
        *PRODUCT_LABELS,
        *TERRITORY_LABELS,
        "order_quantity",
        "unit_price",
        "gross_sales_amount",
        "discount_amount",
        "net_sales_amount",
    ),
    MONTHLY.name: (*MONTHLY.keys, *TOTALS),
    PRODUCTS.name: (
        *PRODUCT_LABELS,
        "product_color",
        "product_style",
        "product_class",
        *TOTALS,
        "discount_rate",
    ),
    TERRITORIES.name: (*TERRITORY_LABELS, *TOTALS, "discount_rate"),
    SEGMENTS.name: (
        "yearly_income",
        "education",
        "occupation",
        "gender",
        "marital_status",
        *TOTALS,
    ),
}


def view_name(mart: str) -> str:
    """Return the name of a mart's curated view."""
    return "curated_" + mart.removeprefix("bi_")


def publish_curated_views(marts: Tables) -> dict[str, DataFrame]:
    """Register a curated temp view for each of the five marts and return the views keyed by mart name."""
    views = {
        mart: marts[mart].selectExpr(*columns)
        for mart, columns in VISIBLE_COLUMNS.items()
    }
    for mart, view in views.items():
        view.createOrReplaceTempView(view_name(mart))
    return views
