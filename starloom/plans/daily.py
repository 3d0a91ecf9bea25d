"""The daily job: load the warehouse, validate it, and publish the dashboard if validation passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.gold.fact import FACT, get_rejected_lines
from starloom.operators.frames import (
    prepend_literal_columns,
    create_literal_df,
    union_by_name,
)
from starloom.plans.dashboard import DASHBOARD_CHECKS, refresh_dashboard
from starloom.plans.run_log import read_last_run
from starloom.plans.warehouse_run import run_warehouse
from starloom.silver.tables import SILVER_TABLES
from starloom.sources.catalog import bronze_name
from starloom.sources.warehouse import Warehouse
from starloom.validation.checklist import require_passed, validate


def load_and_publish(
    spark: SparkSession, input_folder: str, warehouse_folder: str
) -> DataFrame:
    """Ingest new files, validate the warehouse, then refresh and verify the dashboard datasets.

    If the load or a blocking check fails, the job raises and the existing datasets are left unchanged.
    Returns one row per table loaded, check run and dataset published, with ``stage`` set to
    'load', 'validate', 'publish' or 'verify'. Rerunning without new files returns the same rows.
    """
    warehouse = run_warehouse(spark, input_folder, warehouse_folder)
    check_results = validate(spark, warehouse)
    require_passed(check_results)
    datasets = refresh_dashboard(warehouse, enforce=False)
    stage_summaries = {
        "load": _build_load_summary(warehouse),
        "validate": check_results.selectExpr(
            "check_name AS item", "result_rows AS row_count", "failed_rows"
        ),
        "publish": datasets.selectExpr(
            "dataset AS item", "row_count", "0L AS failed_rows", "net_sales_amount"
        ),
        "verify": warehouse[DASHBOARD_CHECKS].selectExpr(
            "'check_dashboard' AS item",
            "count(*) AS row_count",
            "count_if(passed IS NOT TRUE) AS failed_rows",
        ),
    }
    return union_by_name(
        prepend_literal_columns(df, stage=stage)
        for stage, df in stage_summaries.items()
    )


def _build_load_summary(warehouse: Warehouse) -> DataFrame:
    """Return the last run's log entries with rejected row counts per table. Cleaning only drops rejected rows."""
    entries = read_last_run(warehouse).collect()
    row_counts = {name: row_count for name, row_count, _ in entries}
    rejected_counts = {
        name: row_counts[bronze_name(table.source)] - row_counts[name]
        for name, table in SILVER_TABLES.items()
    }
    rejected_counts[FACT] = get_rejected_lines(warehouse).count()
    return create_literal_df(
        warehouse.spark,
        [
            (name, row_count, rejected_counts.get(name, 0), net_sales)
            for name, row_count, net_sales in entries
        ],
        "item string, row_count bigint, failed_rows bigint, net_sales_amount decimal(38,4)",
    )
