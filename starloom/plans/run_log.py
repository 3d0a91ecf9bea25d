"""Audit logs for warehouse runs: row counts, sales totals and data quality rule results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from starloom.concurrency import run_concurrently
from starloom.functions.sql import literal
from starloom.gold.fact import DIMENSION_KEYS, FACT
from starloom.marts.aggregates import AGGREGATE_MARTS
from starloom.marts.order_lines import ALL_DIMENSIONS, ORDER_LINES
from starloom.operators.frames import create_literal_df
from starloom.silver.cleaning import RULE_COUNTS
from starloom.silver.tables import SILVER_TABLES
from starloom.sources.catalog import SOURCES, bronze_name
from starloom.sources.warehouse import Warehouse

RUN_LOG = "run_log"
RULE_LOG = "rule_log"
# Table metadata key for the last run number written to a log.
RUN_NO = "run_no"

MARTS = (ORDER_LINES, *AGGREGATE_MARTS)
WAREHOUSE_TABLES = (
    *map(bronze_name, SOURCES),
    *SILVER_TABLES,
    *ALL_DIMENSIONS,
    FACT,
    *MARTS,
)
NET_SALES_COLUMN = {FACT: "sales_amount", **dict.fromkeys(MARTS, "net_sales_amount")}
# Maps each table that has data quality rules to the name of the dataset those rules validate.
RULE_TARGETS = {
    **{name: name for name in (*SILVER_TABLES, FACT)},
    **{name: f"stg_{name}" for name in DIMENSION_KEYS},
}


def next_run_no(warehouse: Warehouse) -> int:
    """Return the last completed run number plus one, so that a restarted run keeps its number."""
    return warehouse.table(RUN_LOG).notes.get(RUN_NO, 0) + 1


def read_last_run(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and net sales as logged by the last completed run."""
    entries = warehouse[RUN_LOG].filter(f"run_no = {next_run_no(warehouse) - 1}")
    return entries.selectExpr("table_name", "row_count", "net_sales_amount")


def inventory(warehouse: Warehouse) -> DataFrame:
    """Compute row counts and net sales from storage for all warehouse tables, including empty ones."""

    def compute_table_stats(name: str) -> tuple:
        net_sales_sql = (
            f"sum(CAST({NET_SALES_COLUMN[name]} AS decimal(38,4)))"
            if name in NET_SALES_COLUMN
            else "NULL"
        )
        return name, *warehouse[name].selectExpr("count(*)", net_sales_sql).first()

    table_stats = run_concurrently(
        warehouse.spark, compute_table_stats, WAREHOUSE_TABLES
    )
    return create_literal_df(
        warehouse.spark,
        table_stats,
        "table_name string, row_count bigint, net_sales_amount decimal(38,4)",
    )


def recorded_verdicts(warehouse: Warehouse) -> DataFrame:
    """Return the pass and fail counts recorded for each rule during loading.

    Counts are cumulative for silver, and cover the latest snapshot for dimensions and the last staged lines for the fact.
    """
    rule_results = [
        (dataset_name, rule, passed, failed)
        for name, dataset_name in RULE_TARGETS.items()
        for rule, (passed, failed) in warehouse.table(name)
        .notes.get(RULE_COUNTS, {})
        .items()
    ]
    schema = (
        "table_name string, rule_name string, passed_rows bigint, failed_rows bigint"
    )
    return create_literal_df(warehouse.spark, rule_results, schema)


def log_rules(warehouse: Warehouse, run_no: int, started_at: datetime) -> None:
    """Append a run's rule counts to the rule log, unless they are already logged."""
    _append_log(warehouse, RULE_LOG, recorded_verdicts, run_no, started_at)


def log_run(warehouse: Warehouse, run_no: int, started_at: datetime) -> None:
    """Append a completed run to both logs. The run log is written last and marks the run as complete."""
    log_rules(warehouse, run_no, started_at)
    _append_log(warehouse, RUN_LOG, inventory, run_no, started_at)


def _append_log(
    warehouse: Warehouse,
    log_name: str,
    build_entries: Callable[[Warehouse], DataFrame],
    run_no: int,
    started_at: datetime,
) -> None:
    log_table = warehouse.table(log_name)
    if log_table.notes.get(RUN_NO, 0) < run_no:
        timestamp_exprs = (
            f"{literal(started_at)} AS started_at",
            "current_timestamp() AS finished_at",
        )
        log_table.append(
            build_entries(warehouse)
            .selectExpr(f"{run_no} AS run_no", "*", *timestamp_exprs)
            .coalesce(1),
            {RUN_NO: run_no},
        )
