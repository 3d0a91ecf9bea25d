"""Skew-tolerant joins from a large table to its lookup tables.

No broadcast hints are used. Spark broadcasts the lookup side when its size is below the
session's threshold, and shuffles both sides otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import quoted, struct_of
from starloom.operators.frames import add_optimizer_barrier
from starloom.operators.placement import HotKeys


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str | None = None,
    salted: bool = False,
) -> DataFrame:
    """Equi-join ``lookup_df`` to ``df`` on ``keys``, with the optional extra SQL condition ``where``.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if both sides of the join
    come directly from a shuffle. A lookup just aggregated by its keys is already partitioned by
    them, so Spark would skip its shuffle and send the whole hot key to one task. Passing its keys
    through a single-row generator hides that partitioning so that AQE can still split the join.
    Set ``salted`` if the hot keys are already salted: no split is needed, which saves the extra lookup shuffle.
    """
    quoted_keys = [quoted(key) for key in keys]
    aliases = [f"lookup_key_{index}" for index in range(len(keys))]
    if salted:
        aliased_df = lookup_df.withColumnsRenamed(dict(zip(keys, aliases, strict=True)))
    else:
        aliased_df = lookup_df.selectExpr(
            f"* EXCEPT ({', '.join(quoted_keys)})",
            f"inline(array({struct_of(keys)})) AS ({', '.join(aliases)})",
        )
    conditions = [
        f"{key} = {alias}" for key, alias in zip(quoted_keys, aliases, strict=True)
    ]
    return df.join(
        aliased_df, F.expr(" AND ".join([*conditions, f"({where or 'true'})"])), how
    ).drop(*aliases)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, in preparation for deduplicating to the latest record per key.

    An optimizer barrier hides the join's partitioning from the next step. Spark would otherwise
    deduplicate each key in a single task, regardless of how many rows it has.
    """
    return add_optimizer_barrier(
        join_lookup(df, keys_df, keys_df.columns, "left_semi"), keys_df.columns
    )


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    key: str,
    as_of: str,
    columns: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``columns`` (SQL expressions) from the version of ``key`` that is valid at time ``as_of``.

    A version covers ``start_at <= as_of < end_at``. A null end is open-ended, and a key's first version
    also covers all earlier times. Unmatched rows are kept, with nulls. Versions of a key must not
    overlap, so that each row has at most one match and the join does not fan out.

    Pass ``hot_keys`` if ``df`` was salted with it; the history is then shuffled only once. The salt is dropped.
    """
    join_keys = hot_keys.keys if hot_keys else [key]
    versions = (hot_keys.repeated(history) if hot_keys else history).selectExpr(
        *join_keys,
        *columns,
        f"nullif(start_at, min(start_at) OVER (PARTITION BY {', '.join(join_keys)})) AS in_force_from",
        "end_at AS in_force_until",
    )
    validity_condition = f"coalesce({as_of} >= in_force_from, true) AND coalesce({as_of} < in_force_until, true) AND {as_of} IS NOT NULL"
    joined = join_lookup(
        df, versions, join_keys, where=validity_condition, salted=hot_keys is not None
    )
    return joined.drop("in_force_from", "in_force_until", *join_keys[1:])
