"""The four aggregate marts. Each has the same measures and depends only on the order-line mart."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from starloom.marts.measures import (
    LINE_COUNTS,
    RATES,
    SUMS,
    aggregate_measures,
    aggregate_prepartitioned,
)
from starloom.marts.order_lines import ORDER_LINES, order_line_mart
from starloom.operators.frames import Tables, union_by_name
from starloom.operators.placement import find_hot_keys
from starloom.operators.texts import pack_texts, packed_column_names, unpack_texts

MART_MEASURES = (
    *LINE_COUNTS,
    "order_quantity",
    "gross_sales_amount",
    "net_sales_amount",
    "discount_amount",
    *RATES,
)


@dataclass(frozen=True)
class AggregateMart:
    """A mart with one row per combination of ``keys``."""

    name: str
    keys: tuple[str, ...]

    def build(self, order_lines: DataFrame) -> DataFrame:
        """Aggregate order lines to the mart's grain.

        Lines are pre-aggregated to orders, each of which has one customer. This leaves a single
        distinct count, which Spark computes without expanding rows, and mitigates group skew.
        Amounts are summed without their ids, so each task shuffles one total per group, not one per order.
        Product marts skip these steps: an order rarely repeats a product, so they would not reduce the data.
        """
        if "product_id" in self.keys:
            return self._build_by_sorting(order_lines)
        ids = ("customer_id", "sales_order_id")
        exploded = order_lines.selectExpr(
            "*", "explode(array(true, false)) AS summed"
        ).selectExpr(
            *self.keys,
            "summed",
            *(f"if(summed, NULL, {name}) AS {name}" for name in ids),
            *(f"if(summed, {name}, NULL) AS {name}" for name in SUMS),
        )
        orders = aggregate_measures(
            exploded,
            [*self.keys, *ids],
            ["order_line_count", *SUMS],
            order_line_count="count_if(summed)",
        )
        count_exprs = {
            "order_line_count": "sum(order_line_count)",
            "order_count": "count(sales_order_id)",
        }
        return aggregate_measures(orders, self.keys, MART_MEASURES, **count_exprs)

    def build_from_stored(self, order_lines: DataFrame) -> DataFrame:
        """Return the same rows as ``build`` with a single large shuffle. The input should be cheap to rescan."""
        if "product_id" in self.keys:
            return self._build_by_product(order_lines)
        hot_keys = find_hot_keys(order_lines, "customer_id")
        counts = aggregate_prepartitioned(
            hot_keys.placed(order_lines, "sales_order_id"),
            self.keys,
            [*LINE_COUNTS],
            hot_keys,
        )
        return aggregate_measures(
            union_by_name(
                [counts, aggregate_measures(order_lines, self.keys, [*SUMS])]
            ),
            self.keys,
            MART_MEASURES,
        )

    def _build_by_product(self, order_lines: DataFrame) -> DataFrame:
        """Pack labels into one string for the shuffle, sort and aggregation, then unpack once per output row."""
        labels = [
            name
            for name, dtype in order_lines.select(*self.keys).drop("product_id").dtypes
            if dtype == "string"
        ]
        keys = (
            *(name for name in self.keys if name not in labels),
            *packed_column_names("labels"),
        )
        hot_keys = find_hot_keys(order_lines, "product_id")
        lines = hot_keys.placed(
            pack_texts(order_lines, labels, "labels"), "customer_id"
        )
        aggregated = replace(self, keys=keys)._build_by_sorting(lines, hot_keys.keys)
        return unpack_texts(aggregated, labels, "labels").select(
            *self.keys, *MART_MEASURES
        )

    def _build_by_sorting(
        self, order_lines: DataFrame, partition_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Count distinct orders and customers by flagging their first lines, avoiding a hash table entry per line."""
        window_keys = dict.fromkeys([*partition_keys, "customer_id", *self.keys])
        window = f"OVER (PARTITION BY {', '.join(window_keys)} ORDER BY sales_order_id)"
        lines = order_lines.selectExpr(
            "*",
            f"row_number() {window} = 1 AS opens_customer",
            f"NOT (sales_order_id <=> lag(sales_order_id) {window}) AS opens_order",
        )
        count_exprs = {
            "order_count": "count(sales_order_id) FILTER (WHERE opens_order)",
            "customer_count": "count(customer_id) FILTER (WHERE opens_customer)",
        }
        return aggregate_measures(lines, self.keys, MART_MEASURES, **count_exprs)


MONTHLY = AggregateMart(
    "bi_sales_monthly", ("order_year", "order_month", "order_month_name")
)

PRODUCTS = AggregateMart(
    "bi_product_performance",
    (
        "product_category_name",
        "product_subcategory_name",
        "product_id",
        "product_name",
        "product_line",
        "product_class",
        "product_style",
        "product_color",
    ),
)

TERRITORIES = AggregateMart(
    "bi_territory_performance",
    (
        "territory_country_region_code",
        "territory_group",
        "territory_id",
        "territory_name",
    ),
)

SEGMENTS = AggregateMart(
    "bi_customer_segments",
    (
        "yearly_income",
        "education",
        "occupation",
        "gender",
        "marital_status",
        "home_owner_flag",
        "commute_distance",
    ),
)

AGGREGATE_MARTS = {
    mart.name: mart for mart in (MONTHLY, PRODUCTS, TERRITORIES, SEGMENTS)
}


def build_mart(name: str, tables: Tables) -> DataFrame:
    """Build the order-line mart from the star schema, or an aggregate mart from the stored order lines."""
    if name == ORDER_LINES:
        return order_line_mart(tables)
    return AGGREGATE_MARTS[name].build_from_stored(tables[ORDER_LINES])
