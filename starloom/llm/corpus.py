"""Helpers to read and deduplicate operator input and process it with NumPy in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.arrays import list_sizes, run_offsets
from starloom.session import materialize, configure_session

# A task's intermediate arrays use roughly 20 times the chunk size in memory.
CHUNK_BYTES = 3 << 20
LIST_ELEMENT_BYTES = 8

Columns = Mapping[str, Any]


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory, configuring the session to handle skewed joins."""
    return configure_session(spark).read.parquet(f"{corpus_dir}/{name}.parquet")


def deduplicate_by_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` values for each key.

    Key uniqueness is checked first to avoid shuffling full rows when there are no duplicates.
    """
    df = df.where(F.col(key).isNotNull())
    if df.agg(F.count(key) == F.count_distinct(key)).first()[0]:
        return df
    max_row = F.max_by(F.struct("*"), F.struct(key, *order_by))
    return materialize(df.groupBy(key).agg(max_row.alias("row")).select("row.*"))


def select_unique_records(
    df: DataFrame, *columns: str, key: str = "doc_id"
) -> DataFrame:
    """Select ``key`` as a long and ``columns`` as strings, then deduplicate by key."""
    selected_df = df.select(
        F.col(key).cast("long"), *(F.col(name).cast("string") for name in columns)
    )
    return deduplicate_by_key(selected_df, key, columns)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each holding about ``CHUNK_BYTES`` of the ``sized_by`` column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(
                run_offsets(np.cumsum(_byte_sizes(batch[sized_by])) // CHUNK_BYTES)
            ):
                yield pa.RecordBatch.from_pydict(
                    func(batch.slice(start, stop - start)), arrow_schema
                )

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def _byte_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return list_sizes(column) * LIST_ELEMENT_BYTES
    return pc.binary_length(column).fill_null(0).to_numpy()
