"""Queries for the five marts, their curated views and their mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.marts.aggregates import MONTHLY, PRODUCTS, SEGMENTS, TERRITORIES
from starloom.marts.curated import VISIBLE_COLUMNS, publish_curated_views
from starloom.marts.order_lines import ORDER_LINES
from starloom.marts.sketches import MONTHLY_SKETCHES, distinct_rollup, monthly_sketches
from starloom.plans.on_demand import OnDemandTables
from starloom.sources.catalog import LINEAGE


def bi_sales_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the fact table with product, customer, promotion, currency, territory and date attributes."""
    return _load_mart(spark, data_dir, ORDER_LINES).drop(*LINEAGE)


def bi_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month."""
    return _load_mart(spark, data_dir, MONTHLY.name)


def bi_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and its hierarchy as of the order time."""
    return _load_mart(spark, data_dir, PRODUCTS.name)


def bi_territory_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by territory, group and country."""
    return _load_mart(spark, data_dir, TERRITORIES.name)


def bi_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by seven customer demographic attributes."""
    return _load_mart(spark, data_dir, SEGMENTS.name)


def curated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated views of all five marts and return the order-line view."""
    return publish_curated_views(
        OnDemandTables(spark, data_dir).store(*VISIBLE_COLUMNS)
    )[ORDER_LINES]


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per month, per year and overall from persisted monthly sketches."""
    tables = OnDemandTables(spark, data_dir, MONTHLY.keys)
    sketch_table = tables.warehouse.table(MONTHLY_SKETCHES)
    sketch_table.replace(monthly_sketches(tables[ORDER_LINES]))
    return distinct_rollup(sketch_table.read())


def _load_mart(spark: SparkSession, data_dir: str, mart_name: str) -> DataFrame:
    return OnDemandTables(spark, data_dir).store(mart_name)[mart_name]
