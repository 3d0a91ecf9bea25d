"""Product history built from full source snapshots (dumps).

Unlike the product dimension, which never deletes a product, each extract is treated as a complete
snapshot. A product can be deleted and reappear, so this history includes deletes and gaps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import literal
from starloom.operators.changes import as_inserts
from starloom.operators.frames import Tables, union_by_name
from starloom.operators.history import (
    END_PARTITION,
    end_partition_filter,
    snapshot_series_to_states,
    merge_states,
    collapse_to_versions,
)
from starloom.operators.joins import join_as_of, join_lookup
from starloom.operators.latest import RECENCY_ORDER, get_latest_records
from starloom.silver.tables import ORDER_DETAIL, ORDER_HEADER, PRODUCT
from starloom.sources.catalog import EXTRACT_METADATA_COLUMNS, LINEAGE
from starloom.sources.merge import id_range, merge_snapshot
from starloom.sources.table import Table

DUMP_HISTORY = "product_dump_history"
DUMP_MIRROR = "product_dump_mirror"
APPLIED_THROUGH = "applied_through"
UNTRACKED_COLUMNS = ("row_guid",)


def build_dump_history(
    products: DataFrame, dump_times: Sequence[datetime]
) -> DataFrame:
    """Return one row per product version from the cleaned dumps taken at ``dump_times``."""
    return collapse_to_versions(
        _build_product_states(products, dump_times), PRODUCT.key, UNTRACKED_COLUMNS
    )


def load_dump_history(
    products: DataFrame, dump_times: Sequence[datetime], target: Table
) -> None:
    """Merge all unprocessed dumps into the stored history in a single pass."""
    pending_times = _get_pending_dumps(dump_times, target)
    if not target.exists():
        progress = {APPLIED_THROUGH: max(dump_times, default=None)}
        target.replace(
            build_dump_history(products, dump_times),
            progress,
            partition_by=END_PARTITION,
        )
    elif pending_times:
        affected_partitions = target.partitions_where(
            end_partition_filter(pending_times[0])
        )
        history = merge_states(
            target.read(affected_partitions),
            _build_product_states(products, pending_times),
            pending_times[0],
            PRODUCT.key,
            UNTRACKED_COLUMNS,
        )
        target.replace(
            history,
            {APPLIED_THROUGH: pending_times[-1]},
            partitions=affected_partitions,
        )


def mirror_dumps(
    products: DataFrame, dump_times: Sequence[datetime], target: Table
) -> DataFrame:
    """Merge new dumps into a current-state table in order and return the changes, tagged with ``snapshot_at``."""
    source_df = products.drop(*LINEAGE)
    target.create(source_df.schema, id_range(*PRODUCT.key))
    change_dfs = [
        as_inserts(source_df.filter("false"), PRODUCT.key).selectExpr(
            "new.extracted_at AS snapshot_at", "*"
        )
    ]
    for snapshot_at in _get_pending_dumps(dump_times, target):
        dump = get_latest_records(
            source_df.filter(f"extracted_at = {literal(snapshot_at)}"), PRODUCT.key
        )
        changes = merge_snapshot(
            target,
            dump,
            PRODUCT.key,
            ignore=EXTRACT_METADATA_COLUMNS,
            notes={APPLIED_THROUGH: snapshot_at},
        )
        change_dfs.append(
            changes.selectExpr(f"{literal(snapshot_at)} AS snapshot_at", "*")
        )
    return union_by_name(change_dfs)


def get_prices_at_order_time(tables: Tables, history: DataFrame) -> DataFrame:
    """Look up each order line's list price and cost in ``history`` as of the order date.

    ``outcome`` is 'in_force', 'before_first' (falls back to the first version), 'gap' (the product was
    deleted at that time) or 'unknown' (it appears in no dump). Each version is extended to the start
    of the next, so a single as-of join finds the version before a gap and distinguishes a gap from
    an unknown product.
    """
    order_lines = get_latest_records(
        tables[ORDER_DETAIL.name].selectExpr(
            *ORDER_DETAIL.key, "product_id", *RECENCY_ORDER
        ),
        ORDER_DETAIL.key,
    )
    orders = get_latest_records(
        tables[ORDER_HEADER.name].selectExpr(
            "sales_order_id", "order_date", *RECENCY_ORDER
        ),
        ORDER_HEADER.key,
    )
    dated_lines = join_lookup(
        order_lines, orders.drop(*RECENCY_ORDER), ORDER_HEADER.key, "inner"
    )
    extended_versions = history.selectExpr(
        "product_id",
        "struct(start_at, end_at, list_price, standard_cost) AS version",
        "start_at",
        "lead(start_at) OVER (PARTITION BY product_id ORDER BY start_at) AS end_at",
    )
    outcome = F.expr("""CASE WHEN version IS NULL THEN 'unknown'
                WHEN order_date < version.start_at THEN 'before_first'
                WHEN order_date >= version.end_at THEN 'gap'
                ELSE 'in_force' END""")
    classified_lines = join_as_of(
        dated_lines, extended_versions, "product_id", "order_date", ["version"]
    ).withColumn("outcome", outcome)
    return classified_lines.selectExpr(
        *ORDER_DETAIL.key,
        "product_id",
        "order_date",
        "outcome",
        "if(outcome = 'gap', NULL, version.start_at) AS version_start_at",
        "if(outcome = 'gap', NULL, version.list_price) AS list_price",
        "if(outcome = 'gap', NULL, version.standard_cost) AS standard_cost",
    )


def _build_product_states(
    products: DataFrame, dump_times: Sequence[datetime]
) -> DataFrame:
    time_filter = (
        f"extracted_at BETWEEN {literal(min(dump_times))} AND {literal(max(dump_times))}"
        if dump_times
        else "false"
    )
    deduplicated_df = get_latest_records(
        products.drop(*LINEAGE).filter(time_filter), [*PRODUCT.key, "extracted_at"]
    )
    return snapshot_series_to_states(
        deduplicated_df.drop("record_no"), "extracted_at", dump_times
    )


def _get_pending_dumps(dump_times: Sequence[datetime], target: Table) -> list[datetime]:
    watermark = target.noted_time(APPLIED_THROUGH)
    return sorted(
        dump_time
        for dump_time in dump_times
        if watermark is None or dump_time > watermark
    )
