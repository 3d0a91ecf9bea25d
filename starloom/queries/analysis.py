"""Self-service metrics and ad hoc analytical queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.gold.dimensions import PRODUCT
from starloom.marts.aggregates import AGGREGATE_MARTS
from starloom.marts.order_lines import ORDER_LINES
from starloom.plans.on_demand import OnDemandTables
from starloom.reports import metrics, questions


def metrics_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine business measures for every member of the ten business dimensions."""
    return metrics.measures_by_dimension(
        OnDemandTables(spark, data_dir).store(ORDER_LINES)
    )


def metric_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much order and customer counts summed from the marts exceed the exact distinct counts."""
    return metrics.compare_summed_and_distinct_counts(
        OnDemandTables(spark, data_dir).store(*AGGREGATE_MARTS)
    )


def discounted_sales_by_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discounted and highly discounted sales by promotion."""
    return questions.discounting_by_promotion(
        OnDemandTables(spark, data_dir, questions.PROMOTION_LABELS)
    )


def sales_by_income_education_occupation(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Rank combinations of income, education and occupation by net sales."""
    return questions.sales_by_customer_profile(OnDemandTables(spark, data_dir))


def highest_discount_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 products by discount rate, regardless of order count."""
    return questions.most_discounted_products(OnDemandTables(spark, data_dir))


def highest_discount_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank territories with paid sales by discount rate."""
    return questions.most_discounted_territories(OnDemandTables(spark, data_dir))


def selling_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average unit selling price by product category."""
    return questions.selling_prices(OnDemandTables(spark, data_dir))


def high_discount_low_sales_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 highly discounted products with the lowest sales."""
    return questions.low_selling_discounted_products(OnDemandTables(spark, data_dir))


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year net sales growth."""
    return questions.sales_growth(OnDemandTables(spark, data_dir))


def category_sales_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly sales by product category at order time (as-was) and current category (as-is)."""
    tables = OnDemandTables(
        spark, data_dir, ["order_year", "product_category_name"]
    ).store(PRODUCT.name)
    return questions.restated_category_sales(tables)
