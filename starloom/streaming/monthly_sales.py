"""Incrementally update monthly online sales from header, line and offer streams arriving in any order.

The latest header and lines of each order are stored in state tables partitioned by order id range.
Only the orders affected by a batch are read and aggregated, both before and after applying the batch,
and the delta is added to the stored monthly totals. This retracts a corrected row's previous
contribution, even in a long-closed month. Each order belongs to exactly one month, so the distinct
order count is additive, like the amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starloom.concurrency import run_concurrently
from starloom.gold.fact import GRAIN, LINE_AMOUNTS, LINE_PRICES
from starloom.marts.measures import AMOUNTS, aggregate_measures
from starloom.marts.order_lines import AMOUNT_NAMES
from starloom.operators.frames import prepend_literal_columns, union_by_name
from starloom.operators.joins import join_lookup
from starloom.operators.latest import RECENCY_ORDER, get_latest_records
from starloom.session import materialized
from starloom.silver.tables import (
    ORDER_DETAIL,
    ORDER_HEADER,
    ORDER_RANGE,
    SPECIAL_OFFER,
)
from starloom.sources.merge import read_rows_by_keys, upsert_newest
from starloom.sources.table import Table
from starloom.streaming.runner import (
    BATCH_ID,
    process_available_batches,
    is_batch_applied,
)

MONTH = ("order_year", "order_month")
TOTALS = ("order_line_count", "order_count", "order_quantity", *AMOUNTS)
MONTHLY_SCHEMA = (
    "order_year int, order_month int, order_line_count bigint, order_count bigint, order_quantity bigint,"
    " net_sales_amount decimal(38,4), gross_sales_amount decimal(38,4), discount_amount decimal(38,6)"
)


def update_monthly_sales(
    raw_headers: DataFrame,
    raw_lines: DataFrame,
    raw_offers: DataFrame,
    monthly_table: Table,
) -> None:
    """Update ``monthly_table`` with all records that have arrived on the three streams since the last call."""
    streams = {
        "headers": ORDER_HEADER.clean(raw_headers).selectExpr(
            "sales_order_id",
            "year(order_date) AS order_year",
            "month(order_date) AS order_month",
            "online_order_flag AND territory_id IS NOT NULL AND due_date IS NOT NULL AS is_sale",
            *RECENCY_ORDER,
        ),
        "lines": ORDER_DETAIL.clean(raw_lines).selectExpr(
            *GRAIN, *SPECIAL_OFFER.key, *LINE_PRICES, *RECENCY_ORDER
        ),
        "offers": SPECIAL_OFFER.clean(raw_offers).selectExpr(*SPECIAL_OFFER.key),
    }
    sales_state = _MonthlySalesState(monthly_table, streams)
    # Union the three streams so they share a checkpoint and advance together.
    process_available_batches(
        union_by_name(
            prepend_literal_columns(df, kind=kind) for kind, df in streams.items()
        ),
        monthly_table,
        sales_state.apply,
        *sales_state.state,
    )


class _MonthlySalesState:
    """Manage the monthly table and its state tables. ``waiting`` tracks orders that reference an offer not yet received."""

    def __init__(self, monthly_table: Table, streams: dict[str, DataFrame]) -> None:
        def create_state_table(
            name: str, df: DataFrame, partition_by: str | None = None
        ) -> Table:
            table = Table(monthly_table.spark, (monthly_table.location / name).path)
            table.create(df.schema, partition_by)
            return table

        monthly_table.create(StructType.fromDDL(MONTHLY_SCHEMA))
        self.monthly = monthly_table
        self.headers = create_state_table("headers", streams["headers"], ORDER_RANGE)
        self.lines = create_state_table("lines", streams["lines"], ORDER_RANGE)
        self.offers = create_state_table("offers", streams["offers"])
        self.waiting = create_state_table(
            "waiting", streams["lines"].select(*ORDER_HEADER.key, *SPECIAL_OFFER.key)
        )
        self.state = (self.headers, self.lines, self.offers, self.waiting)

    def apply(self, batch_df: DataFrame, progress: dict[str, int]) -> None:
        """Apply a micro-batch. Totals are updated first because they need the previous state; the state update is idempotent."""
        with materialized(batch_df) as materialized_df:
            headers, lines, offers = (
                materialized_df.filter(f"kind = '{table.name}'").select(
                    table.schema.names
                )
                for table in (self.headers, self.lines, self.offers)
            )
            if not is_batch_applied(self.monthly, progress[BATCH_ID]):
                self._update_months(headers, lines, offers, progress)
            self._update_state(headers, lines, offers, progress)

    def _update_months(
        self,
        headers: DataFrame,
        lines: DataFrame,
        offers: DataFrame,
        progress: dict[str, int],
    ) -> None:
        resolved_orders = join_lookup(
            self.waiting.read(), offers, SPECIAL_OFFER.key, "left_semi"
        )
        order_keys = union_by_name(
            df.select(*ORDER_HEADER.key) for df in (headers, lines, resolved_orders)
        )
        with materialized(order_keys.distinct()) as affected_keys:
            old_headers = read_rows_by_keys(self.headers, affected_keys)
            old_lines = read_rows_by_keys(self.lines, affected_keys)
            old_totals = _aggregate_monthly_sales(
                old_headers, old_lines, self.offers.read()
            )
            new_totals = _aggregate_monthly_sales(
                get_latest_records(old_headers.unionByName(headers), ORDER_HEADER.key),
                get_latest_records(old_lines.unionByName(lines), GRAIN),
                self.offers.read().union(offers),
            )
            retractions = old_totals.selectExpr(
                *MONTH, *(f"-{name} AS {name}" for name in TOTALS)
            )
            monthly_totals = aggregate_measures(
                union_by_name([self.monthly.read(), new_totals, retractions]),
                MONTH,
                TOTALS,
            )
            self.monthly.replace(
                monthly_totals.filter("order_line_count > 0"), progress
            )

    def _update_state(
        self,
        headers: DataFrame,
        lines: DataFrame,
        offers: DataFrame,
        progress: dict[str, int],
    ) -> None:
        known_offers = self.offers.read().union(offers).distinct()
        offer_references = self.waiting.read().union(
            lines.select(self.waiting.schema.names)
        )
        writes = (
            lambda: upsert_newest(self.headers, headers, ORDER_HEADER.key, progress),
            lambda: upsert_newest(self.lines, lines, GRAIN, progress),
            lambda: self.offers.replace(known_offers, progress),
            lambda: self.waiting.replace(
                join_lookup(
                    offer_references, known_offers, SPECIAL_OFFER.key, "left_anti"
                ).distinct(),
                progress,
            ),
        )
        run_concurrently(self.monthly.spark, lambda write: write(), writes)


def _aggregate_monthly_sales(
    headers: DataFrame, lines: DataFrame, offers: DataFrame
) -> DataFrame:
    lines_with_headers = join_lookup(
        lines.drop(*RECENCY_ORDER),
        headers.filter("is_sale").drop(*RECENCY_ORDER),
        ORDER_HEADER.key,
        "inner",
    )
    sales = join_lookup(lines_with_headers, offers, SPECIAL_OFFER.key, "left_semi")
    amount_exprs = (
        f"{expr} AS {AMOUNT_NAMES[name]}" for name, expr in LINE_AMOUNTS.items()
    )
    return aggregate_measures(sales.selectExpr("*", *amount_exprs), MONTH, TOTALS)
