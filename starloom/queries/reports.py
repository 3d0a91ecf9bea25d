"""Dashboard queries: the fourteen datasets, global filters and refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.marts.aggregates import MONTHLY
from starloom.marts.order_lines import ORDER_LINES
from starloom.plans.dashboard import refresh_dashboard
from starloom.plans.on_demand import OnDemandTables
from starloom.plans.run_log import MARTS
from starloom.reports import datasets
from starloom.reports.filters import Filters, filtered_totals
from starloom.session import materialize

# Filters applied when the dashboard first opens.
DEFAULT_FILTERS: Filters = {
    "order_year": (2023, 2024),
    "product_category_name": ("Garden", "Kitchen"),
    "territory_group": ("Inner Coast", "High Moors"),
    "education": ("First Degree", "Secondary"),
}


def report_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI tiles: totals, distinct customers, average order value and discount rate."""
    order_lines_df = materialize(
        OnDemandTables(spark, data_dir, MONTHLY.keys)[ORDER_LINES]
    )
    return datasets.kpi_summary(
        {ORDER_LINES: order_lines_df, MONTHLY.name: MONTHLY.build(order_lines_df)}
    )


def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, orders, customers and rates by month."""
    return datasets.monthly_trend(OnDemandTables(spark, data_dir))


def report_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, orders and rates by year."""
    return datasets.yearly_summary(OnDemandTables(spark, data_dir))


def report_discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross sales, discounts and net sales by month."""
    return datasets.discount_impact(OnDemandTables(spark, data_dir))


def report_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by net sales."""
    return datasets.categories(OnDemandTables(spark, data_dir))


def report_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product subcategories by net sales."""
    return datasets.subcategories(OnDemandTables(spark, data_dir))


def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 products by net sales."""
    return datasets.top_products(OnDemandTables(spark, data_dir))


def report_top_discount_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 products by discount rate among those with at least ten orders."""
    return datasets.top_discount_products(OnDemandTables(spark, data_dir))


def report_territory_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank territory groups by net sales."""
    return datasets.territory_groups(OnDemandTables(spark, data_dir))


def report_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank territories by net sales."""
    return datasets.territories(OnDemandTables(spark, data_dir))


def report_territory_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank territories by discount rate."""
    return datasets.territory_discounts(OnDemandTables(spark, data_dir))


def report_income_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank income bands by net sales."""
    return datasets.income_segments(OnDemandTables(spark, data_dir))


def report_education_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank combinations of education and occupation by net sales."""
    return datasets.education_occupation(OnDemandTables(spark, data_dir))


def report_top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 demographic segments by net sales."""
    return datasets.top_segments(OnDemandTables(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, publish and validate all datasets, and return each dataset's row count and totals."""
    return refresh_dashboard(OnDemandTables(spark, data_dir).store(*MARTS).warehouse)


def dashboard_global_filters(
    spark: SparkSession, data_dir: str, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Return row counts and totals for each dataset and the order-line mart after applying ``filters``."""
    marts = OnDemandTables(spark, data_dir).store(*MARTS)
    dataset_dfs = {
        name: build_dataset(marts) for name, build_dataset in datasets.DATASETS.items()
    }
    return filtered_totals({**dataset_dfs, ORDER_LINES: marts[ORDER_LINES]}, filters)
