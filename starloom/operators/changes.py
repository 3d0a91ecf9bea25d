"""SCD Type 1 maintenance: compute and apply the inserts, updates and deletes that sync a table to a snapshot."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from starloom.functions.sql import literal, quoted, struct_of


def any_changed_sql(columns: Sequence[str]) -> str:
    """Return a null-safe SQL predicate for whether any of ``columns`` differs between ``old`` and ``new``."""
    return (
        " OR ".join(f"NOT (old.{name} <=> new.{name})" for name in map(quoted, columns))
        or "false"
    )


def changed_columns_sql(columns: Sequence[str]) -> str:
    """Return SQL listing the ``columns`` that differ between ``old`` and ``new``, sorted and comma-separated."""
    name_exprs = ", ".join(
        f"if({any_changed_sql([name])}, {literal(name)}, NULL)"
        for name in sorted(columns)
    )
    return f"concat_ws(',', {name_exprs})"


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys`` into ``old`` and ``new`` structs, which are null where a side lacks the key.

    Both sides must have at most one row per key, and no null keys.
    """
    value_struct = struct_of(name for name in new_df.columns if name not in keys)
    return old_df.selectExpr(*keys, f"{value_struct} AS old").join(
        new_df.selectExpr(*keys, f"{value_struct} AS new"), list(keys), "full"
    )


def compute_changes(
    target: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return old/new pairs that differ outside ``ignore``, with ``action`` set to 'insert', 'update' or 'delete'."""
    compare_columns = [
        name for name in snapshot.columns if name not in {*keys, *ignore}
    ]
    action = (
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'"
        f" WHEN {any_changed_sql(compare_columns)} THEN 'update' END AS action"
    )
    return (
        join_old_and_new(target, snapshot, keys)
        .selectExpr("*", action)
        .filter("action IS NOT NULL")
    )


def as_inserts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert ``df`` to an insert-only change set for an initial load."""
    value_struct = struct_of(name for name in df.columns if name not in keys)
    return df.selectExpr(
        *keys,
        f"if(false, {value_struct}, NULL) AS old",
        f"{value_struct} AS new",
        "'insert' AS action",
    )


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    pack: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Merge ``changes`` into ``target``. ``pack`` is applied before the join, and the result stays packed."""
    upserts = changes.filter("action <> 'delete'").selectExpr(*keys, "new.*")
    return (
        pack(target)
        .join(changes.selectExpr(*keys), list(keys), "left_anti")
        .unionByName(pack(upserts))
    )


def apply_changes_single_shuffle(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sort_expr: Column,
    partition_expr: Column,
    pack: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Like ``apply_changes``, in one shuffle that partitions by ``partition_expr`` and sorts by ``sort_expr`` and ``keys``.

    Both expressions must be functionally dependent on the keys.
    """
    source = changes.selectExpr(*keys, "new.*", "action AS merge_action")
    unioned = pack(
        target.selectExpr("*", "string(NULL) AS merge_action").unionByName(source)
    )
    partitioned = unioned.withColumns(
        {"merge_section": sort_expr, "merge_task": partition_expr}
    ).repartition("merge_task")
    has_change = f"count(merge_action) OVER (PARTITION BY merge_section, {', '.join(keys)}, merge_task) > 0"
    # Null keys never match, consistent with join semantics.
    is_matched = " AND ".join([has_change, *(f"{key} IS NOT NULL" for key in keys)])
    flagged = partitioned.selectExpr(
        "*", f"coalesce(merge_action <> 'delete', NOT ({is_matched})) AS merge_keeps"
    )
    return flagged.filter("merge_keeps").drop(
        "merge_action", "merge_section", "merge_task", "merge_keeps"
    )
