"""Silver layer queries: cleaned tables loaded via streaming, and data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.latest import get_latest_with_version_count
from starloom.plans.on_demand import OnDemandTables
from starloom.plans.run_log import RULE_LOG
from starloom.silver import quality, references, tables
from starloom.silver.cleaning import SilverTable
from starloom.sources.catalog import LINEAGE, SOURCES, PROCESSING_TIME_EXPR
from starloom.sources.extracts import Extracts
from starloom.sources.warehouse import Warehouse
from starloom.streaming.cleaning import clean_stream


def silver_sales_order_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order headers with non-null keys, no due or ship date before the order date, and no negative amounts."""
    return _load_via_stream(spark, data_dir, tables.ORDER_HEADER)


def silver_sales_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with non-null keys and a valid quantity, price, discount and total."""
    return _load_via_stream(spark, data_dir, tables.ORDER_DETAIL)


def silver_sales_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer accounts with a non-null ID and modification timestamp."""
    return _load_via_stream(spark, data_dir, tables.CUSTOMER)


def silver_sales_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales territories with non-null, non-negative sales and cost amounts."""
    return _load_via_stream(spark, data_dir, tables.TERRITORY)


def silver_sales_special_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return special offers with a valid discount, quantity range and date range."""
    return _load_via_stream(spark, data_dir, tables.SPECIAL_OFFER)


def silver_sales_special_offer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offer-to-product mappings where both foreign keys are non-null."""
    return _load_via_stream(spark, data_dir, tables.OFFER_PRODUCT)


def silver_sales_currency_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exchange rates with three-character currency codes and positive rates."""
    return _load_via_stream(spark, data_dir, tables.CURRENCY_RATE)


def silver_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return person records with the demographics XML parsed into typed columns."""
    return _load_via_stream(spark, data_dir, tables.PERSON)


def silver_person_email_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return email addresses where both IDs and the modification timestamp are non-null."""
    return _load_via_stream(spark, data_dir, tables.EMAIL_ADDRESS)


def silver_person_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses with the spatial point decoded to latitude and longitude, dropping rows with invalid points."""
    return _load_via_stream(spark, data_dir, tables.ADDRESS)


def silver_person_state_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return states and provinces with a non-null country code."""
    return _load_via_stream(spark, data_dir, tables.STATE_PROVINCE)


def silver_person_country_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries with a non-null code and modification timestamp."""
    return _load_via_stream(spark, data_dir, tables.COUNTRY_REGION)


def silver_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with no negative stock, cost, price or weight, and a valid selling date range."""
    return _load_via_stream(spark, data_dir, tables.PRODUCT)


def silver_product_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product subcategories with a non-null category ID."""
    return _load_via_stream(spark, data_dir, tables.PRODUCT_SUBCATEGORY)


def silver_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product categories with a non-null ID and modification timestamp."""
    return _load_via_stream(spark, data_dir, tables.PRODUCT_CATEGORY)


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass and fail each silver data quality rule, and append the counts to the rule log."""
    log = Warehouse.scratch(spark).table(RULE_LOG)
    log.append(
        quality.compute_rule_metrics(
            Extracts(spark, data_dir).sources(SOURCES)
        ).selectExpr("*", PROCESSING_TIME_EXPR)
    )
    return log.read().drop(*LINEAGE)


def rejected_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected source rows with their rejection reasons, and write the raw values to a quarantine table."""
    quarantine_table = Warehouse.scratch(spark).table(quality.QUARANTINE)
    quarantine_table.replace(
        quality.rejected_rows(Extracts(spark, data_dir).sources(SOURCES))
    )
    return quarantine_table.read().drop("raw_values")


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicate business keys in each silver table."""
    return quality.profile_business_keys(
        OnDemandTables(spark, data_dir).several(tables.SILVER_TABLES)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in silver and report whether each parent row was rejected or never received."""
    return references.find_orphaned_keys(Extracts(spark, data_dir).sources(SOURCES))


def latest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each order line, with its version count."""
    order_lines_df = OnDemandTables(spark, data_dir)[tables.ORDER_DETAIL.name].drop(
        *LINEAGE
    )
    return get_latest_with_version_count(order_lines_df, tables.ORDER_DETAIL.key)


def _load_via_stream(
    spark: SparkSession, data_dir: str, spec: SilverTable
) -> DataFrame:
    target = Warehouse.scratch(spark).table(spec.name)
    clean_stream(Extracts(spark, data_dir).stream(spec.source), spec, target)
    return target.read().drop(*LINEAGE)
