"""Warehouse pipeline: loads JSON files into bronze, silver, dimension, fact and mart tables.

Each table commits the input versions it has processed together with its data. Steps whose inputs
are unchanged are skipped, so a run is idempotent and can be resumed after stopping at any point.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from contextlib import nullcontext
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.casts import lenient_cast
from starloom.functions.dates import from_micros
from starloom.functions.sql import literal
from starloom.gold.calendar import CALENDAR, load_calendar
from starloom.gold.dimensions import VERSIONED_DIMENSIONS
from starloom.gold.fact import FACT, FACT_SOURCES, SURROGATE_KEYS, load_fact
from starloom.gold.promotion import PROMOTION, load_promotions
from starloom.marts.aggregates import AGGREGATE_MARTS, build_mart
from starloom.marts.order_lines import ALL_DIMENSIONS, ORDER_LINES
from starloom.operators.clustering import cluster_by_range
from starloom.plans.maintenance import CLUSTERED_BY
from starloom.plans.run_log import log_run, next_run_no
from starloom.silver.cleaning import EXTRACT_SPAN, SilverTable
from starloom.silver.tables import ORDER_HEADER, SILVER_TABLES, SPECIAL_OFFER
from starloom.sources.catalog import bronze_name
from starloom.sources.table import Progress, Table
from starloom.sources.warehouse import INPUTS, Warehouse, new_generation
from starloom.streaming.ingestion import ingest, verify_counts

# Gold table metadata keys: the latest extract loaded (high-water mark) and a full refresh's initial snapshot time.
LOADED_THROUGH = "loaded_through"
HISTORY_STARTS = "history_starts"
BEGINNING_OF_TIME = datetime.min.replace(tzinfo=timezone.utc)

logger = logging.getLogger(__name__)


def run_warehouse(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    full_refresh: bool = False,
    files_per_batch: int | None = None,
) -> Warehouse:
    """Load the fifteen JSON source directories under ``input_dir`` and return the warehouse.

    An incremental run ingests only new files and merges one snapshot per extract into the
    dimension histories. A full refresh rebuilds from scratch with a single snapshot, then
    atomically replaces all existing tables, history and progress once the last table is written.
    ``files_per_batch`` splits a large backlog into batches, so a restart reprocesses only one batch.
    """
    with (
        new_generation(spark, warehouse_dir)
        if full_refresh
        else nullcontext(warehouse_dir)
    ) as target_dir:
        warehouse = Warehouse(spark, target_dir)
        run = _WarehouseRun(
            warehouse, input_dir, files_per_batch, single_snapshot=full_refresh
        )
        run_concurrently(spark, run.load_source, SILVER_TABLES.values())
        run_concurrently(spark, run.load_dimension, ALL_DIMENSIONS)
        run.load_fact()
        run.load_order_lines()
        run_concurrently(spark, run.load_aggregate, AGGREGATE_MARTS)
        log_run(warehouse, run.number, run.started_at)
    return warehouse


class _WarehouseRun:
    """The steps of a pipeline run. Each refreshes one table, or one source's bronze and silver tables."""

    def __init__(
        self,
        warehouse: Warehouse,
        path: str,
        files_per_batch: int | None,
        single_snapshot: bool,
    ) -> None:
        self.warehouse = warehouse
        self.input_folder = path
        self.files_per_batch = files_per_batch
        self.single_snapshot = single_snapshot
        self.number = next_run_no(warehouse)
        self.started_at = datetime.now(timezone.utc)

    def load_source(self, spec: SilverTable) -> None:
        source_dir = f"{self.input_folder}/{spec.source}"
        bronze = self.warehouse.table(bronze_name(spec.source))
        ingest(source_dir, bronze, self.number, self.files_per_batch)
        counts = verify_counts(source_dir, bronze)
        logger.info(
            "Run %d: verified %d rows of %s", self.number, counts.count_tgt, bronze.name
        )

        def append_to_silver(target: Table, progress: Progress) -> None:
            raw_df = bronze.read(appended_after=_last_read_version(target, bronze.name))
            spec.append(self._with_extract_time(raw_df), target, progress)

        self._refresh(spec.name, [bronze.name], append_to_silver)

    def load_dimension(self, name: str) -> None:
        if name == CALENDAR:
            self._refresh(
                name, [ORDER_HEADER.name], partial(load_calendar, self.warehouse)
            )
        elif name == PROMOTION:
            self._refresh(
                name, [SPECIAL_OFFER.name], partial(load_promotions, self.warehouse)
            )
        else:
            self._refresh(name, VERSIONED_DIMENSIONS[name].inputs, self._merge_history)

    def load_fact(self) -> None:
        self._refresh(FACT, FACT_SOURCES, self._merge_fact)

    def load_order_lines(self) -> None:
        self._rebuild(ORDER_LINES, [FACT, *ALL_DIMENSIONS])

    def load_aggregate(self, name: str) -> None:
        self._rebuild(name, [ORDER_LINES])

    def _refresh(
        self,
        name: str,
        inputs: Iterable[str],
        load_fn: Callable[[Table, Progress], None],
    ) -> None:
        target = self.warehouse.table(name)
        input_versions = self.warehouse.versions(inputs)
        if target.notes.get(INPUTS) == input_versions:
            logger.info("Run %d: %s is up to date", self.number, name)
            return
        start = time.monotonic()
        load_fn(target, {INPUTS: input_versions})
        logger.info(
            "Run %d: loaded %s in %.1f s", self.number, name, time.monotonic() - start
        )

    def _rebuild(self, name: str, inputs: Iterable[str]) -> None:
        def overwrite_mart(target: Table, progress: Progress) -> None:
            df = build_mart(name, self.warehouse)
            cluster_cols = target.notes.get(CLUSTERED_BY)
            target.replace(
                (
                    cluster_by_range(df, cluster_cols, digests=SURROGATE_KEYS)
                    if cluster_cols
                    else df
                ),
                progress,
            )

        self._refresh(name, inputs, overwrite_mart)

    def _with_extract_time(self, raw_df: DataFrame) -> DataFrame:
        """Default a missing ``extracted_at`` to the run start time, so those rows form one extract per run."""
        dtype = dict(raw_df.dtypes).get("extracted_at")
        timestamp_expr = (
            lenient_cast("extracted_at", dtype, "timestamp") if dtype else "NULL"
        )
        return raw_df.withColumn(
            "extracted_at",
            F.expr(f"coalesce({timestamp_expr}, {literal(self.started_at)})"),
        )

    def _merge_history(self, target: Table, progress: Progress) -> None:
        """Merge snapshots starting at the earliest extract with new rows; a late-arriving file can move that back."""
        dimension = VERSIONED_DIMENSIONS[target.name]
        new_extracts = self._new_extracts(target, progress)
        if not new_extracts:
            if not target.exists():
                dimension.merge_snapshots(self.warehouse, target)
            target.annotate(progress)
            return
        watermark = max(
            new_extracts[-1], target.noted_time(LOADED_THROUGH) or BEGINNING_OF_TIME
        )
        history_start = (
            watermark
            if self.single_snapshot
            else target.noted_time(HISTORY_STARTS) or BEGINNING_OF_TIME
        )
        metadata = {
            **progress,
            LOADED_THROUGH: watermark,
            HISTORY_STARTS: history_start,
        }
        merge_from = max(new_extracts[0], history_start)
        if merge_from == watermark:
            dimension.merge_snapshot(self.warehouse, target, watermark, metadata)
        else:
            dimension.merge_snapshots(self.warehouse, target, merge_from, metadata)

    def _merge_fact(self, target: Table, progress: Progress) -> None:
        """Merge into the fact table, staging only orders affected from the earliest extract with new rows onward."""
        pending = self._new_extracts(target, progress)
        watermark = target.noted_time(LOADED_THROUGH) or BEGINNING_OF_TIME
        metadata = {**progress, LOADED_THROUGH: max([watermark, *pending])}
        if not target.exists():
            load_fact(self.warehouse, target, metadata)
        elif pending:
            load_fact(
                self.warehouse,
                target,
                metadata,
                changed_since=pending[0],
                is_late=pending[0] <= watermark,
            )
        else:
            target.annotate(metadata)

    def _new_extracts(self, target: Table, progress: Progress) -> list[datetime]:
        """Return the min and max extract times of each silver append that ``target`` has not yet read, sorted."""
        unread = (
            self.warehouse.table(name).notes_after(_last_read_version(target, name))
            for name in progress[INPUTS]
        )
        return sorted(
            from_micros(micros)
            for commits in unread
            for meta in commits
            for micros in meta[EXTRACT_SPAN]
        )


def _last_read_version(target: Table, input_name: str) -> int:
    return target.notes.get(INPUTS, {}).get(input_name, 0)
