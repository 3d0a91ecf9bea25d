"""Global dashboard filters. Each applies to a dataset's final output, and only if the dataset has that column."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.errors import validate_names
from starloom.marts.measures import AMOUNTS, aggregate_measures
from starloom.operators.frames import prepend_literal_columns, union_by_name

Filters = Mapping[str, Collection[str | int] | None]

# Filterable dashboard columns and their value types.
FILTER_COLUMNS = {
    "order_year": int,
    "order_month": int,
    "product_category_name": str,
    "product_subcategory_name": str,
    "territory_group": str,
    "territory_name": str,
    "yearly_income": str,
    "education": str,
    "occupation": str,
}


def applicable_filter_columns(df: DataFrame, filters: Filters) -> list[str]:
    """Return the sorted filter columns that apply to ``df``. Filters with no values are ignored."""
    validate_names(filters, FILTER_COLUMNS, "filters")
    return sorted(
        column for column, values in filters.items() if values and column in df.columns
    )


def apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    """Return the rows that match one of the filter values in every applicable column."""
    for column in applicable_filter_columns(df, filters):
        df = df.filter(F.col(column).isin(list(filters[column])))
    return df


def dataset_totals(df: DataFrame) -> DataFrame:
    """Return a single row with the dataset's row count and the sums of its three amount columns."""
    return aggregate_measures(df, [], ["row_count", *AMOUNTS], row_count="count(*)")


def filtered_totals(datasets: Mapping[str, DataFrame], filters: Filters) -> DataFrame:
    """Return one row per dataset with the applied filter columns and the totals after filtering."""
    return union_by_name(
        prepend_literal_columns(
            dataset_totals(apply_filters(df, filters)),
            dataset=name,
            applied_filters=",".join(applicable_filter_columns(df, filters)),
        )
        for name, df in datasets.items()
    )
