"""Build, check and query a sales warehouse."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import DataQualityError, NotLoadedError
from starloom.marts.curated import publish_curated_views
from starloom.marts.measures import MEASURES, NAMED_FILTERS
from starloom.marts.order_lines import ORDER_LINES
from starloom.plans.daily import load_and_publish
from starloom.plans.dashboard import refresh_dashboard
from starloom.plans.live_tables import LIVE_MONTHLY_SALES, update_live_tables
from starloom.plans.maintenance import ROWS_PER_FILE, cluster_tables
from starloom.plans.run_log import read_last_run
from starloom.plans.warehouse_run import run_warehouse
from starloom.reports.datasets import DATASETS
from starloom.reports.filters import FILTER_COLUMNS, apply_filters
from starloom.reports.metrics import (
    BUSINESS_DIMENSIONS,
    BUSINESS_MEASURES,
    MEMBER,
    measures_by_dimension,
)
from starloom.session import build_session
from starloom.silver.quality import QUARANTINE, rejected_rows
from starloom.sources.catalog import SOURCES, bronze_name
from starloom.sources.export import FILES_PER_SOURCE, describe_export, export_sources
from starloom.sources.extracts import Extracts
from starloom.sources.warehouse import Warehouse, superseded_folders
from starloom.validation import checklist

Command = Callable[[SparkSession, Namespace], None]

POSITIONALS = {
    "archive": "folder with one Parquet table per raw table",
    "landing": "folder with one subfolder of JSON lines per source",
    "warehouse": "folder of the stored tables",
    "statement": "Spark SQL text",
}


def export(spark: SparkSession, options: Namespace) -> None:
    """Write the archive's sources as JSON lines, replacing the earlier export."""
    export_sources(Extracts(spark, options.archive), options.landing, options.files)
    _show(describe_export(spark, options.landing).orderBy("source_table"), options)


def run(spark: SparkSession, options: Namespace) -> None:
    """Load new JSON files through bronze, silver and the star schema into the marts."""
    loaded = run_warehouse(
        spark,
        options.landing,
        options.warehouse,
        options.full_refresh,
        options.files_per_batch,
    )
    _show(read_last_run(loaded), options)


def daily(spark: SparkSession, options: Namespace) -> None:
    """Load new files, validate the warehouse, and only then publish and verify the dashboard."""
    _show(load_and_publish(spark, options.landing, options.warehouse), options)


def live(spark: SparkSession, options: Namespace) -> None:
    """Update current orders and monthly sales from the archive's new files."""
    warehouse = Warehouse(spark, options.warehouse)
    update_live_tables(Extracts(spark, options.archive), warehouse)
    _show(warehouse[LIVE_MONTHLY_SALES].orderBy("order_year", "order_month"), options)


def validate(spark: SparkSession, options: Namespace) -> None:
    """Run the checklist on the star schema and the marts."""
    verdicts = checklist.validate(spark, Warehouse(spark, options.warehouse))
    _show(verdicts, options)
    checklist.require_passed(verdicts)


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Publish and check the dashboard's datasets."""
    _show(refresh_dashboard(Warehouse(spark, options.warehouse)), options)


def report(spark: SparkSession, options: Namespace) -> None:
    """Show one dashboard dataset, or the order lines, under the dashboard's filters."""
    marts = Warehouse(spark, options.warehouse)
    rows = (
        marts[ORDER_LINES]
        if options.dataset == ORDER_LINES
        else DATASETS[options.dataset](marts)
    )
    _show(
        apply_filters(
            rows, {column: getattr(options, column) for column in FILTER_COLUMNS}
        ),
        options,
    )


def metrics(spark: SparkSession, options: Namespace) -> None:
    """Show named sales measures by business dimensions."""
    rows = measures_by_dimension(
        Warehouse(spark, options.warehouse), options.measures, options.by, options.only
    )
    _show(rows.orderBy(*MEMBER), options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL over the warehouse's tables, logs and curated views."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.create_views()
    publish_curated_views(warehouse)
    _show(spark.sql(options.statement), options)


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Store the bronze rows that cleaning drops, and count them by the rules they break."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.table(QUARANTINE).replace(
        rejected_rows({source: warehouse[bronze_name(source)] for source in SOURCES})
    )
    reasons = ["table_name", "failed_rules"]
    _show(warehouse[QUARANTINE].groupBy(reasons).count().orderBy(reasons), options)


def cluster(spark: SparkSession, options: Namespace) -> None:
    """Lay the fact and the marts out so that merges and filters read few files."""
    effect = cluster_tables(Warehouse(spark, options.warehouse), options.rows_per_file)
    _show(effect.orderBy("table_name", "column_name"), options)


def superseded(spark: SparkSession, options: Namespace) -> None:
    """List the folders that hold only replaced data and may be removed."""
    for folder in superseded_folders(spark, options.warehouse):
        print(folder)


def build_parser() -> ArgumentParser:
    """The command line: one subcommand per job."""
    parser = ArgumentParser(prog="starloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *positionals: str) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--show", type=int, default=100, metavar="N", help="result rows to print"
        )
        for name in positionals:
            subparser.add_argument(name, help=POSITIONALS[name])
        return subparser

    add(export, "archive", "landing").add_argument(
        "--files", type=int, default=FILES_PER_SOURCE, help="per source"
    )
    add(cluster, "warehouse").add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE
    )
    add(daily, "landing", "warehouse")
    add(live, "archive", "warehouse")
    add(sql, "warehouse", "statement")
    for command in (validate, dashboard, quarantine, superseded):
        add(command, "warehouse")

    running = add(run, "landing", "warehouse")
    running.add_argument(
        "--full-refresh",
        action="store_true",
        help="discard all tables, history and progress",
    )
    running.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="ingest a backlog in steps of this size",
    )

    reporting = add(report, "warehouse")
    reporting.add_argument("dataset", choices=[*DATASETS, ORDER_LINES])
    for column, kind in FILTER_COLUMNS.items():
        reporting.add_argument(
            "--" + column.replace("_", "-"), nargs="+", type=kind, metavar="VALUE"
        )

    measuring = add(metrics, "warehouse")
    measuring.add_argument(
        "--measures", nargs="+", choices=MEASURES, default=BUSINESS_MEASURES
    )
    measuring.add_argument(
        "--by", nargs="+", choices=BUSINESS_DIMENSIONS, default=BUSINESS_DIMENSIONS
    )
    measuring.add_argument(
        "--only",
        nargs="+",
        choices=NAMED_FILTERS,
        default=(),
        help="filters on the lines",
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status: 1 if the data failed a check or is not loaded."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options)
    except (DataQualityError, NotLoadedError) as error:
        print(f"starloom: {error}", file=sys.stderr)
        return 1
    return 0


def _show(rows: DataFrame, options: Namespace) -> None:
    rows.show(options.show, truncate=False)
