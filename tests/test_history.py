"""Compare SCD Type 2 histories with a pure Python replay of their snapshots."""

import random

import pytest

from starloom.operators.frames import create_literal_df
from starloom.operators.history import (
    roll_back_history,
    snapshot_series_to_states,
    merge_snapshot,
    collapse_to_versions,
)
from starloom.session import materialize
from tests.archives import utc_midnight
from tests.comparison import to_sorted_rows

TIMES = [utc_midnight(month) for month in range(1, 7)]
SCHEMA = "id int, tracked_value string, note int"


@pytest.fixture(scope="module")
def snapshots():
    """Generate snapshots with updated, deleted and reinserted keys. The third snapshot is empty."""
    rng = random.Random(7)
    values = ["a", "a", "a", "A", "", None]
    return {
        snapshot_time: [
            (key, rng.choice(values), rng.randrange(9))
            for key in range(60)
            if rng.random() < fraction
        ]
        for snapshot_time, fraction in zip(
            TIMES, [0.8, 0.8, 0, 0.8, 0.9, 0.8], strict=True
        )
    }


def replay_snapshots(snapshots):
    closed, current = [], {}
    for snapshot_time, rows in snapshots.items():
        rows_by_key = {key: (value, note) for key, value, note in rows}
        for key, (value, note, start) in list(current.items()):
            if key not in rows_by_key or rows_by_key[key][0] != value:
                closed.append((key, value, note, start, snapshot_time))
                del current[key]
        for key, (value, note) in rows_by_key.items():
            current[key] = (
                value,
                note,
                current[key][2] if key in current else snapshot_time,
            )
    return {*closed, *((key, *version, None) for key, version in current.items())}


def assert_versions(history_df, expected):
    rows = to_sorted_rows(
        history_df, ["id", "tracked_value", "note", "start_at", "end_at"]
    )
    assert (len(rows), set(rows)) == (len(expected), expected)


@pytest.fixture(scope="module")
def history(spark, snapshots):
    rows = [
        (*row, snapshot_time)
        for snapshot_time, snapshot_rows in snapshots.items()
        for row in snapshot_rows
    ]
    states_df = snapshot_series_to_states(
        create_literal_df(spark, rows, f"{SCHEMA}, taken_at timestamp"),
        "taken_at",
        TIMES,
    )
    return materialize(collapse_to_versions(states_df, ["id"], untracked=["note"]))


def test_full_build_matches_replay(history, snapshots):
    assert_versions(history, replay_snapshots(snapshots))


def test_incremental_merge_matches_replay(spark, history, snapshots):
    merged_df = history.limit(0)
    for snapshot_time, rows in snapshots.items():
        merged_df = materialize(
            merge_snapshot(
                merged_df,
                create_literal_df(spark, rows, SCHEMA),
                snapshot_time,
                ["id"],
                ["note"],
            )
        )
    assert_versions(merged_df, replay_snapshots(snapshots))


def test_merging_latest_snapshot_is_idempotent(spark, history, snapshots):
    latest_df = create_literal_df(spark, snapshots[TIMES[-1]], SCHEMA)
    assert_versions(
        merge_snapshot(history, latest_df, TIMES[-1], ["id"], ["note"]),
        replay_snapshots(snapshots),
    )


def test_corrected_snapshot_supersedes_original_merge(spark, history, snapshots):
    corrected_rows = snapshots[TIMES[-2]]
    merged_df = merge_snapshot(
        history,
        create_literal_df(spark, corrected_rows, SCHEMA),
        TIMES[-1],
        ["id"],
        ["note"],
    )
    assert_versions(
        merged_df, replay_snapshots({**snapshots, TIMES[-1]: corrected_rows})
    )


def test_rollback_restores_previous_history(history, snapshots):
    previous_versions = replay_snapshots(
        {snapshot_time: snapshots[snapshot_time] for snapshot_time in TIMES[:-1]}
    )
    rolled_back_rows = to_sorted_rows(
        roll_back_history(history, TIMES[-1]),
        ["id", "tracked_value", "start_at", "end_at"],
    )
    assert set(rolled_back_rows) == {
        (key, value, start, end) for key, value, _, start, end in previous_versions
    }
