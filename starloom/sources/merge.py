"""Merge operations for tables that are range-partitioned by ID. Only affected partitions are rewritten."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.changes import (
    apply_changes,
    apply_changes_single_shuffle,
    as_inserts,
    compute_changes,
)
from starloom.operators.digests import pack_digests, unpack_digests
from starloom.operators.joins import filter_by_keys
from starloom.operators.latest import get_latest_records
from starloom.operators.placement import find_hot_keys
from starloom.session import materialize
from starloom.sources.table import Check, Notes, Partitions, Table

# A full range of order IDs holds roughly 1-2 GB of fact rows.
IDS_PER_RANGE = 4_000_000
WRITERS_PER_RANGE = 8


def id_range(column: str) -> str:
    """Return the SQL expression for an ID's range. IDs are sequential, so recent changes fall in few ranges."""
    return f"{column} DIV {IDS_PER_RANGE}"


def repartition_for_write(
    df: DataFrame, partition_by: str | None, keys: Sequence[str]
) -> DataFrame:
    """Shuffle each table partition into a few tasks to limit its file count. Spark splits oversized tasks.

    Sorting keeps rows with the same first key adjacent, which improves compression.
    """
    if not partition_by:
        return df
    writer_bucket = _writer_bucket(partition_by, keys[0], WRITERS_PER_RANGE)
    rebalanced_df = (
        df.withColumn("writer", writer_bucket)
        .hint("rebalance", "writer")
        .drop("writer")
    )
    return rebalanced_df.sortWithinPartitions(F.expr(partition_by), *keys)


def read_rows_by_keys(table: Table, keys_df: DataFrame) -> DataFrame:
    """Read the rows that match a key in ``keys_df``, pruning unrelated partitions."""
    return filter_by_keys(table.read(table.partitions_of(keys_df)), keys_df)


def merge_snapshot(
    table: Table,
    snapshot_df: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
    notes: Notes | None = None,
    check: Check | None = None,
    stored: DataFrame | None = None,
    digests: Sequence[str] = (),
) -> DataFrame:
    """Insert, update and delete rows so that the table matches ``snapshot_df``, and return the changes.

    A new table is range-partitioned by the first key. The ``ignore`` columns are excluded from
    change detection. For a partial snapshot, pass the existing rows in its scope as ``stored``;
    all other rows are left unchanged. ``digests`` lists hexadecimal hash columns, which are
    shuffled as binary.
    """
    if not table.exists():
        table.replace(snapshot_df, notes, check, partition_by=id_range(keys[0]))
        return as_inserts(table.read(), keys)
    changes_df = materialize(
        compute_changes(
            table.read() if stored is None else stored, snapshot_df, keys, ignore
        )
    )
    if changes_df.isEmpty():
        table.annotate(notes)
    else:
        partitions = table.partitions_of(changes_df)
        table.replace(
            build_updated_partitions(table, partitions, changes_df, keys, digests),
            notes,
            check,
            partitions=partitions,
        )
    return changes_df


def build_updated_partitions(
    table: Table,
    partitions: Partitions,
    changes_df: DataFrame,
    keys: Sequence[str],
    digests: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``partitions`` with the changes applied, repartitioned for writing.

    Changes are applied in the write tasks with a single shuffle, unless the first key is too skewed for that.
    """
    existing_df = table.read(partitions)
    pack = partial(pack_digests, columns=digests)
    partition_by = table.partition_by
    if (
        not partition_by
        or find_hot_keys(
            existing_df.select(keys[0]).union(changes_df.select(keys[0])), keys[0]
        ).pieces
    ):
        return unpack_digests(
            repartition_for_write(
                apply_changes(existing_df, changes_df, keys, pack), partition_by, keys
            ),
            digests,
        )
    shuffle_partitions = int(table.spark.conf.get("spark.sql.shuffle.partitions"))
    writer_bucket = _writer_bucket(
        partition_by,
        keys[0],
        WRITERS_PER_RANGE * math.ceil(shuffle_partitions / len(partitions)),
    )
    return unpack_digests(
        apply_changes_single_shuffle(
            existing_df, changes_df, keys, F.expr(partition_by), writer_bucket, pack
        ),
        digests,
    )


def upsert_newest(
    table: Table, updates_df: DataFrame, keys: Sequence[str], notes: Notes | None = None
) -> None:
    """Upsert ``updates_df``, keeping the latest record per key. Older records never overwrite newer ones."""
    partitions = table.partitions_of(updates_df)
    merged_df = get_latest_records(table.read(partitions).unionByName(updates_df), keys)
    table.replace(
        repartition_for_write(merged_df, table.partition_by, keys),
        notes,
        partitions=partitions,
    )


def _writer_bucket(partition_by: str, key: str, writers_per_range: int) -> Column:
    return F.hash(
        F.expr(partition_by), F.pmod(F.xxhash64(key), F.lit(writers_per_range))
    )
