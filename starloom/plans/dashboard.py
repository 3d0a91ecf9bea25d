"""Publish and validate the dashboard datasets after a warehouse run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.concurrency import run_concurrently
from starloom.errors import NotLoadedError
from starloom.operators.expectations import enforce_rules
from starloom.operators.frames import prepend_literal_columns, union_by_name
from starloom.plans.run_log import MARTS
from starloom.reports.datasets import DATASETS
from starloom.reports.filters import dataset_totals
from starloom.sources.warehouse import Warehouse
from starloom.validation.dashboard import reconcile_dashboard

DASHBOARD_CHECKS = "dashboard_checks"


def refresh_dashboard(warehouse: Warehouse, enforce: bool = True) -> DataFrame:
    """Rebuild the fourteen stored datasets from the marts and return their row counts and totals.

    Fails before writing if any mart is missing or stale. Reconciliation results are stored as
    well. If ``enforce`` is set, KPIs that do not match the marts fail the job; an empty dataset
    is only recorded, since a new warehouse may have no sales yet.
    """
    if stale_marts := [name for name in MARTS if not warehouse.is_up_to_date(name)]:
        raise NotLoadedError(
            f"Finish the warehouse run first; missing or stale: {', '.join(stale_marts)}"
        )
    marts = {name: warehouse[name] for name in MARTS}
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(name).replace(DATASETS[name](marts)),
        DATASETS,
    )

    warehouse.table(DASHBOARD_CHECKS).replace(reconcile_dashboard(warehouse))
    if enforce:
        enforce_rules(
            warehouse[DASHBOARD_CHECKS],
            {"agrees_with_marts": "passed OR figure = 'row_count'"},
            "The dashboard",
        )

    totals = union_by_name(
        prepend_literal_columns(dataset_totals(warehouse[name]), dataset=name)
        for name in DATASETS
    )
    return totals.selectExpr(
        "dataset",
        "row_count",
        "row_count > 0 AS has_rows",
        "* EXCEPT (dataset, row_count)",
    )
