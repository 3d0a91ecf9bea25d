"""SCD Type 2 history: one row per version of a key, valid from ``start_at`` until ``end_at``.

All columns are tracked except those listed in ``untracked``. A change in a tracked column creates a new
version; untracked columns are updated in place. Comparisons are null-safe and strings must match exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import literal, quoted, struct_of

VALIDITY_COLUMNS = ("start_at", "end_at")
IS_CURRENT = "end_at IS NULL"
# History tables are partitioned by end_at in epoch seconds, so merges can prune partitions of closed versions.
OPEN_PARTITION = "open"
END_PARTITION = f"coalesce(string(unix_seconds(end_at)), '{OPEN_PARTITION}')"


def end_partition_filter(since: datetime) -> Callable[[str], bool]:
    """Return a predicate for partitions that may contain versions that are open or end at or after ``since``."""
    return (
        lambda partition: partition == OPEN_PARTITION
        or int(partition) + 1 > since.timestamp()
    )


def tracked_columns(
    df: DataFrame, keys: Sequence[str], untracked: Sequence[str]
) -> list[str]:
    """Return the columns that trigger a new version when they change."""
    return [
        name
        for name in df.columns
        if name not in {*keys, *untracked, *VALIDITY_COLUMNS}
    ]


def snapshot_to_states(snapshot: DataFrame, snapshot_time: datetime) -> DataFrame:
    """Convert snapshot rows to open-ended states valid from ``snapshot_time``."""
    return snapshot.selectExpr(
        "*",
        f"{literal(snapshot_time)} AS start_at",
        "CAST(NULL AS timestamp_ltz) AS end_at",
    )


def snapshot_series_to_states(
    snapshots: DataFrame, time_column: str, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Convert full snapshots to states valid until the next of ``snapshot_times``, even if that snapshot is empty."""
    next_time_entries = ", ".join(
        f"{literal(time)}, {literal(next_time)}"
        for time, next_time in pairwise(sorted(snapshot_times))
    )
    end_at = (
        f"try_element_at(map({next_time_entries}), {time_column})"
        if next_time_entries
        else "CAST(NULL AS timestamp_ltz)"
    )
    return snapshots.selectExpr(
        f"* EXCEPT ({time_column})", f"{time_column} AS start_at", f"{end_at} AS end_at"
    )


def collapse_to_versions(
    states: DataFrame, keys: Sequence[str], untracked: Sequence[str] = ()
) -> DataFrame:
    """Collapse each key's contiguous states with equal tracked values into versions.

    A gap closes a version even if the same values reappear. Untracked columns come from a version's
    last state. A key has at most one state per snapshot, which bounds the window size.
    """
    window_sql = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY start_at)"
    tracked = tracked_columns(states, keys, untracked)
    other_columns = [quoted(name) for name in states.columns if name not in tracked]
    states_with_next = states.selectExpr(
        *other_columns, f"{struct_of(tracked)} AS tracked"
    ).selectExpr(
        "*",
        f"min(start_at) {window_sql} AS first_start",
        f"lead(start_at) {window_sql} AS next_start",
        f"lead(tracked) {window_sql} = tracked AS next_is_equal",
    )
    last_states = states_with_next.filter(
        "(next_is_equal AND next_start = end_at) IS NOT TRUE"
    )
    column_exprs = {name: f"tracked.{quoted(name)}" for name in tracked}
    column_exprs["start_at"] = (
        f"coalesce(lag(next_start) {window_sql}, first_start) AS start_at"
    )
    return last_states.selectExpr(
        *(column_exprs.get(name, quoted(name)) for name in states.columns)
    )


def roll_back_history(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Drop versions that started at or after ``cutoff`` and reopen those closed at or after it."""
    cutoff_sql = literal(cutoff)
    return history.filter(f"start_at < {cutoff_sql}").withColumn(
        "end_at", F.expr(f"if(end_at < {cutoff_sql}, end_at, NULL)")
    )


def merge_states(
    history: DataFrame,
    states: DataFrame,
    since: datetime,
    keys: Sequence[str],
    untracked: Sequence[str] = (),
) -> DataFrame:
    """Merge ``states``, which must be complete from ``since`` onward, into ``history``.

    Versions closed earlier pass through unchanged, without a shuffle. The version valid at ``since``
    is extended if its values are unchanged, and closed if they differ or its key is missing. Any
    later history is replaced, so the merge is idempotent and a snapshot that turns out to have
    been incomplete can be reprocessed.
    """
    cutoff_sql = literal(since)
    active_at_cutoff = history.filter(
        f"start_at < {cutoff_sql} AND (end_at IS NULL OR end_at >= {cutoff_sql})"
    )
    clipped = active_at_cutoff.selectExpr(
        "* EXCEPT (end_at)", f"{cutoff_sql} AS end_at"
    )
    return history.filter(f"end_at < {cutoff_sql}").unionByName(
        collapse_to_versions(clipped.unionByName(states), keys, untracked)
    )


def merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    snapshot_time: datetime,
    keys: Sequence[str],
    untracked: Sequence[str] = (),
) -> DataFrame:
    """Merge the latest full snapshot, which must have one row per key, into ``history``."""
    return merge_states(
        history,
        snapshot_to_states(snapshot, snapshot_time),
        snapshot_time,
        keys,
        untracked,
    )
