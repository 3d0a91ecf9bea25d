"""Warehouse tables computed directly from the extract archive, for ad hoc queries and backfills."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import datetime
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import run_concurrently
from starloom.functions.sql import literal
from starloom.gold.calendar import CALENDAR, calendar, load_calendar
from starloom.gold.dimensions import VERSIONED_DIMENSIONS
from starloom.gold.fact import FACT, fact_rows, load_fact
from starloom.gold.promotion import PROMOTION, load_promotions, promotion_snapshot
from starloom.marts.aggregates import AGGREGATE_MARTS, build_mart
from starloom.marts.order_lines import (
    ALL_DIMENSIONS,
    ORDER_LINES,
    required_input_tables,
    project_order_lines,
    order_line_mart,
)
from starloom.operators.history import roll_back_history
from starloom.silver.tables import SILVER_TABLES
from starloom.sources.catalog import INGESTION_METADATA_EXPRS
from starloom.sources.extracts import Extracts
from starloom.sources.warehouse import Warehouse

STAR_SCHEMA = (*ALL_DIMENSIONS, FACT)
LAYERS = (SILVER_TABLES, ALL_DIMENSIONS, [FACT], [ORDER_LINES], AGGREGATE_MARTS)

# For each star schema table, DEFINITIONS builds its lazy DataFrame and LOADS writes it to a stored table.
DEFINITIONS = {
    **{name: dimension.history for name, dimension in VERSIONED_DIMENSIONS.items()},
    PROMOTION: promotion_snapshot,
    CALENDAR: calendar,
    FACT: fact_rows,
}
LOADS = {
    **{
        name: dimension.merge_snapshots
        for name, dimension in VERSIONED_DIMENSIONS.items()
    },
    PROMOTION: load_promotions,
    CALENDAR: load_calendar,
    FACT: load_fact,
}


class OnDemandTables:
    """Provides any silver, gold or mart table by name, as a lazy DataFrame over the raw tables.

    Spark does not eliminate left joins whose columns are unused, so callers that need only some
    order-line mart columns should pass them as ``line_columns``. Unmaterialized aggregate marts prune
    their inputs automatically: sales by product never reads customer data. Tables that are read more
    than once should first be materialized with ``store``; materialized tables are never pruned.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        line_columns: Collection[str] | None = None,
    ) -> None:
        self.spark = spark
        self.extracts = Extracts(spark, folder)
        self._line_columns = line_columns
        self._before: datetime | None = None
        self._frames: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}
        self._stored: set[str] = set()

    @cached_property
    def warehouse(self) -> Warehouse:
        """The scratch warehouse that holds the materialized tables."""
        return Warehouse.scratch(self.spark)

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._frames:
                self._frames[name] = self._define(name)
        return self._frames[name]

    def several(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return several tables by name. They are opened concurrently because each requires reading file footers."""
        unique_names = list(dict.fromkeys(names))
        return dict(
            zip(
                unique_names,
                run_concurrently(self.spark, self.__getitem__, unique_names),
                strict=True,
            )
        )

    def store(self, *names: str) -> OnDemandTables:
        """Materialize tables in the scratch warehouse, layer by layer, with the same checks as a scheduled load.

        As in a scheduled load, marts are built from the stored order lines, and those from the stored star schema.
        """
        if any(name == ORDER_LINES or name in AGGREGATE_MARTS for name in names):
            names = (
                *names,
                *(
                    name
                    for name in (*STAR_SCHEMA, ORDER_LINES)
                    if name not in self._stored
                ),
            )
        targets = {name: self.warehouse.table(name) for name in names}
        self.several(
            table
            for dimension in VERSIONED_DIMENSIONS.values()
            if dimension.name in names
            for table in dimension.inputs
        )

        def load_table(name: str) -> None:
            if name in LOADS:
                LOADS[name](self, targets[name])
            else:
                targets[name].replace(
                    self[name]
                    if name in SILVER_TABLES
                    else build_mart(name, self.warehouse)
                )
            self._frames[name] = targets[name].read()
            self._stored.add(name)

        for layer in LAYERS:
            run_concurrently(
                self.spark, load_table, (name for name in layer if name in names)
            )
        return self

    def before(self, extract_time: datetime) -> OnDemandTables:
        """Return the tables as of just before ``extract_time``. Materialized histories are rolled back, not rebuilt."""
        prior_tables = OnDemandTables(
            self.spark, self.extracts.folder, self._line_columns
        )
        prior_tables.extracts, prior_tables._before = self.extracts, extract_time
        prior_tables._frames = {
            name: roll_back_history(self[name], extract_time)
            for name in self._stored & set(VERSIONED_DIMENSIONS)
        }
        return prior_tables

    def extract_times(self, silver_names: Iterable[str]) -> list[datetime]:
        """Return the timestamps of extracts that contain any raw rows, valid or not, for these silver tables."""
        return self.extracts.times(SILVER_TABLES[name].source for name in silver_names)

    def _define(self, name: str) -> DataFrame:
        if name in SILVER_TABLES:
            return self._cleaned(name)
        if name in AGGREGATE_MARTS:
            mart = AGGREGATE_MARTS[name]
            return mart.build(
                self[ORDER_LINES]
                if ORDER_LINES in self._stored
                else self._order_lines(mart.keys)
            )
        if name == ORDER_LINES:
            return self._order_lines(self._line_columns)
        return DEFINITIONS[name](self)

    def _cleaned(self, name: str) -> DataFrame:
        raw_df = self.extracts.source(SILVER_TABLES[name].source).selectExpr(
            "*", *INGESTION_METADATA_EXPRS
        )
        if self._before:
            raw_df = raw_df.filter(f"extracted_at < {literal(self._before)}")
        return SILVER_TABLES[name].clean(raw_df)

    def _order_lines(self, columns: Collection[str] | None) -> DataFrame:
        if columns is not None:
            return project_order_lines(
                self.several([*required_input_tables(columns), *self._stored]), columns
            )
        return order_line_mart(self.several(STAR_SCHEMA))
