"""Validation queries. Each runs against a fresh build of the tables it checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.gold.dimensions import VERSIONED_DIMENSIONS
from starloom.marts.order_lines import ORDER_LINES
from starloom.plans.dashboard import DASHBOARD_CHECKS, refresh_dashboard
from starloom.plans.on_demand import STAR_SCHEMA, OnDemandTables
from starloom.plans.run_log import MARTS
from starloom.validation import marts, star_schema
from starloom.validation.checklist import validate


def check_gold_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dimension has one current row per business key and the fact table has one row per order line."""
    return star_schema.unique_keys(OnDemandTables(spark, data_dir).store(*STAR_SCHEMA))


def check_version_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for overlapping validity intervals among the versions of each dimension member."""
    return star_schema.version_overlaps(
        OnDemandTables(spark, data_dir).store(*VERSIONED_DIMENSIONS)
    )


def check_fact_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every foreign key in the fact table resolves to a dimension row."""
    return star_schema.key_resolution(
        OnDemandTables(spark, data_dir).store(*STAR_SCHEMA)
    )


def check_fact_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table's amounts with the latest source order lines."""
    return star_schema.fact_measures(
        OnDemandTables(spark, data_dir).store(*VERSIONED_DIMENSIONS)
    )


def check_fact_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact table's row count matches the number of online order lines in the source."""
    return star_schema.fact_row_count(
        OnDemandTables(spark, data_dir).store(*VERSIONED_DIMENSIONS)
    )


def check_order_line_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the order-line mart preserves the fact table's rows, grain and totals."""
    return marts.order_line_totals(OnDemandTables(spark, data_dir).store(ORDER_LINES))


def check_mart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the aggregate marts' totals with the order-line mart."""
    return marts.aggregate_totals(_store_marts(spark, data_dir))


def check_mart_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the aggregate marts' rates match their formulas."""
    return marts.rate_formulas(_store_marts(spark, data_dir))


def check_display_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for nulls in the display columns that the dashboard requires."""
    return marts.display_fields(_store_marts(spark, data_dir))


def check_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the published KPIs match the marts and the main chart datasets are non-empty."""
    warehouse = _store_marts(spark, data_dir).warehouse
    refresh_dashboard(warehouse)
    return warehouse[DASHBOARD_CHECKS]


def post_run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine star schema and mart checks and return one result per check."""
    return validate(spark, _store_marts(spark, data_dir))


def _store_marts(spark: SparkSession, data_dir: str) -> OnDemandTables:
    """Persist the five marts along with their upstream fact and dimension tables."""
    return OnDemandTables(spark, data_dir).store(*MARTS)
