"""Two streaming tables updated directly from the extract archive between warehouse runs."""

from __future__ import annotations

from starloom.silver.tables import ORDER_DETAIL, ORDER_HEADER, SPECIAL_OFFER
from starloom.sources.extracts import Extracts
from starloom.sources.warehouse import Warehouse
from starloom.streaming.monthly_sales import update_monthly_sales
from starloom.streaming.orders import upsert_orders

LIVE_ORDERS = "live_orders"
LIVE_MONTHLY_SALES = "live_monthly_sales"


def update_live_tables(extracts: Extracts, warehouse: Warehouse) -> None:
    """Incrementally update current orders and monthly sales from files added to the archive since the last call."""
    headers, lines, offers = (
        extracts.stream(table.source)
        for table in (ORDER_HEADER, ORDER_DETAIL, SPECIAL_OFFER)
    )
    upsert_orders(headers, warehouse.table(LIVE_ORDERS))
    update_monthly_sales(headers, lines, offers, warehouse.table(LIVE_MONTHLY_SALES))
