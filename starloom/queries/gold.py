"""Star schema queries: staging snapshots, persisted dimension and fact tables, and load audits."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import EPOCH
from starloom.gold import audits, product_dumps
from starloom.gold.calendar import CALENDAR
from starloom.gold.dimensions import (
    CURRENCY,
    CUSTOMER,
    PRODUCT,
    TERRITORY,
    VERSIONED_DIMENSIONS,
    get_latest_contact,
)
from starloom.gold.fact import (
    FACT,
    FACT_SOURCES,
    RULES,
    TECHNICAL_COLUMNS,
    build_candidate_lines,
    load_fact,
    get_rejected_lines,
)
from starloom.gold.promotion import PROMOTION
from starloom.gold.versioned import VersionedDimension
from starloom.operators.expectations import rule_counts
from starloom.plans.on_demand import OnDemandTables
from starloom.plans.run_log import RULE_LOG, log_rules, next_run_no
from starloom.silver import tables as silver
from starloom.sources.catalog import LINEAGE


def stg_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage current customers with person, email and address attributes, plus placeholders for unknown customers."""
    return _staged(spark, data_dir, CUSTOMER)


def stg_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage current products with their hierarchy, plus placeholders for sold products missing from the source."""
    return _staged(spark, data_dir, PRODUCT)


def stg_dim_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage current exchange rates, plus placeholders for missing rates and the base currency."""
    return _staged(spark, data_dir, CURRENCY)


def stg_dim_sales_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage current territories, plus placeholders for those that appear only in orders."""
    return _staged(spark, data_dir, TERRITORY)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension from one snapshot per extract."""
    return _load_dimension(spark, data_dir, CUSTOMER.name)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 product dimension from one snapshot per extract."""
    return _load_dimension(spark, data_dir, PRODUCT.name)


def dim_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 exchange rate dimension from one snapshot per extract."""
    return _load_dimension(spark, data_dir, CURRENCY.name)


def dim_sales_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 sales territory dimension from one snapshot per extract."""
    return _load_dimension(spark, data_dir, TERRITORY.name)


def dim_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the promotion dimension with the latest values for each promotion (SCD Type 1)."""
    return _load_dimension(spark, data_dir, PROMOTION)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, from a year before the first order to a year after the last due or ship date."""
    return _load_dimension(spark, data_dir, CALENDAR)


def fact_internet_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of online order lines, with amounts and the dimension keys effective at order time."""
    tables = OnDemandTables(spark, data_dir).store(
        *VERSIONED_DIMENSIONS, PROMOTION, FACT
    )
    return tables[FACT].drop(*TECHNICAL_COLUMNS)


def rejected_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online order lines rejected from the fact table, with the reasons and excluded sales amounts."""
    return get_rejected_lines(OnDemandTables(spark, data_dir))


def fact_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the online order lines that pass and fail each of the fact table's fifteen data quality rules."""
    return rule_counts(
        build_candidate_lines(
            OnDemandTables(spark, data_dir).store(*VERSIONED_DIMENSIONS)
        ),
        RULES,
    )


def dimension_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-rule pass and fail counts logged when loading the five dimension snapshots."""
    started_at = datetime.now(timezone.utc)
    warehouse = (
        OnDemandTables(spark, data_dir)
        .store(*VERSIONED_DIMENSIONS, PROMOTION)
        .warehouse
    )
    log_rules(warehouse, next_run_no(warehouse), started_at)
    return warehouse[RULE_LOG].select(
        "table_name", "rule_name", "passed_rows", "failed_rows"
    )


def customer_latest_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest email address and the shipping address of their latest order."""
    return get_latest_contact(OnDemandTables(spark, data_dir))


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surrogate keys shared by multiple versions, which would fan out a join on that key alone."""
    return audits.find_duplicate_surrogate_keys(
        OnDemandTables(spark, data_dir).store(*VERSIONED_DIMENSIONS)
    )


def late_member_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each placeholder member's source row arrived and how many sales still reference the placeholder."""
    return audits.audit_placeholders(
        OnDemandTables(spark, data_dir).store(*VERSIONED_DIMENSIONS)
    )


def customer_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest extract into the history built from earlier extracts and classify each customer's change."""
    tables = OnDemandTables(spark, data_dir)
    latest_extract_time = max(tables.extract_times(CUSTOMER.inputs), default=EPOCH)
    history_table = (
        tables.before(latest_extract_time)
        .store(CUSTOMER.name)
        .warehouse.table(CUSTOMER.name)
    )
    before_df = history_table.read()
    CUSTOMER.merge_snapshot(
        tables.several(CUSTOMER.inputs), history_table, latest_extract_time
    )
    return audits.classify_member_changes(CUSTOMER, before_df, history_table.read())


def fact_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines the latest extract inserts, updates and deletes in a fact table built from earlier extracts."""
    tables = OnDemandTables(spark, data_dir).store(*VERSIONED_DIMENSIONS)
    latest_extract_time = max(tables.extract_times(FACT_SOURCES), default=EPOCH)
    fact_table = tables.before(latest_extract_time).store(FACT).warehouse.table(FACT)
    return audits.get_fact_line_changes(
        load_fact(tables, fact_table, changed_since=latest_extract_time)
    )


def product_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product version history from full snapshots, with gaps where a product was absent."""
    tables = OnDemandTables(spark, data_dir)
    history_table = tables.warehouse.table(product_dumps.DUMP_HISTORY)
    product_dumps.load_dump_history(*_product_snapshots(tables), history_table)
    return history_table.read()


def product_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a product table to each full snapshot in order and return the change log."""
    tables = OnDemandTables(spark, data_dir)
    changes = product_dumps.mirror_dumps(
        *_product_snapshots(tables), tables.warehouse.table(product_dumps.DUMP_MIRROR)
    )
    value_cols = ("new.product_name", "new.list_price", "new.modified_at")
    return changes.selectExpr("snapshot_at", "product_id", "action", *value_cols)


def product_asof_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each order line's list price and cost as of the order time."""
    tables = OnDemandTables(spark, data_dir)
    return product_dumps.get_prices_at_order_time(
        tables, product_dumps.build_dump_history(*_product_snapshots(tables))
    )


def _staged(
    spark: SparkSession, data_dir: str, dimension: VersionedDimension
) -> DataFrame:
    return dimension.snapshot(
        OnDemandTables(spark, data_dir).several(dimension.inputs)
    ).drop(*LINEAGE)


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension_name: str
) -> DataFrame:
    return (
        OnDemandTables(spark, data_dir)
        .store(dimension_name)[dimension_name]
        .drop(*LINEAGE)
    )


def _product_snapshots(tables: OnDemandTables) -> tuple[DataFrame, list[datetime]]:
    """Return the silver products and all snapshot times, including snapshots with no valid rows."""
    return tables[silver.PRODUCT.name], tables.extract_times([silver.PRODUCT.name])
