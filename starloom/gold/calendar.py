"""The date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.dates import date_key
from starloom.operators.frames import Tables
from starloom.operators.uniqueness import require_unique
from starloom.silver.tables import ORDER_HEADER
from starloom.sources.table import Notes, Table

CALENDAR = "dim_date"
MARGIN_DAYS = 365


def day_attributes(date_expr: str) -> dict[str, str]:
    """Map each date dimension column to SQL over ``date_expr``. Sunday is day 1; weeks follow ISO 8601."""
    return {
        "date_key": date_key(date_expr),
        "date": date_expr,
        "year": f"year({date_expr})",
        "quarter": f"quarter({date_expr})",
        "month": f"month({date_expr})",
        "month_name": f"date_format({date_expr}, 'MMMM')",
        "day": f"day({date_expr})",
        "day_of_week": f"dayofweek({date_expr})",
        "week_of_year": f"weekofyear({date_expr})",
    }


def calendar(tables: Tables, margin_days: int = MARGIN_DAYS) -> DataFrame:
    """Return one row per day spanning all order, due and ship dates, padded by ``margin_days`` on each side.

    The result is empty if there are no orders. Years have four digits, so it never reaches four million rows.
    """
    date_range_df = tables[ORDER_HEADER.name].selectExpr(
        f"to_date(min(least(order_date, due_date, ship_date))) - {margin_days} AS first_day",
        f"to_date(max(greatest(order_date, due_date, ship_date))) + {margin_days} AS last_day",
    )
    dates_df = date_range_df.selectExpr(
        "explode(sequence(first_day, last_day)) AS date"
    )
    return dates_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in day_attributes("date").items())
    )


def load_calendar(tables: Tables, target: Table, notes: Notes | None = None) -> None:
    """Rebuild and overwrite the date dimension."""
    target.replace(
        calendar(tables), notes, lambda df: require_unique(df, ["date_key"], CALENDAR)
    )
