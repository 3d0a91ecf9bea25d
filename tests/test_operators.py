"""Unit tests for data quality rules, deduplication, joins, change detection and ranking."""

import pytest

from starloom.errors import DataQualityError
from starloom.operators.changes import apply_changes, compute_changes
from starloom.operators.conform import conform
from starloom.operators.expectations import (
    RuleMonitor,
    filter_invalid_rows,
    filter_valid_rows,
    non_negative_rules,
    not_null_rules,
    enforce_rules,
    rule_counts,
)
from starloom.operators.frames import create_literal_df
from starloom.operators.joins import join_as_of, join_lookup
from starloom.operators.latest import get_latest_records, get_latest_with_version_count
from starloom.operators.ranking import rank_rows, top_n
from starloom.operators.uniqueness import profile_keys, require_unique
from tests.archives import utc_midnight
from tests.comparison import to_sorted_rows

RULES = not_null_rules("id") | non_negative_rules("amount")


@pytest.fixture
def payments(spark):
    return create_literal_df(
        spark,
        [(1, 0.0), (1, 0.0), (2, -1.0), (3, None), (None, None)],
        "id int, amount double",
    )


def test_filter_valid_rows_treats_null_result_as_failure_and_keeps_duplicates(payments):
    assert to_sorted_rows(filter_valid_rows(payments, RULES)) == [(1, 0.0), (1, 0.0)]


def test_invalid_rows_list_all_failed_rules(payments):
    invalid_rows = to_sorted_rows(
        filter_invalid_rows(payments, RULES), ["id", "failed_rules"]
    )
    assert invalid_rows == [
        (None, "valid_amount,valid_id"),
        (2, "valid_amount"),
        (3, "valid_amount"),
    ]


def test_rules_are_counted_independently(payments):
    assert to_sorted_rows(rule_counts(payments, RULES)) == [
        ("valid_amount", 2, 3),
        ("valid_id", 4, 1),
    ]
    assert to_sorted_rows(rule_counts(payments.limit(0), RULES)) == [
        ("valid_amount", 0, 0),
        ("valid_id", 0, 0),
    ]


def test_rule_monitor_collects_metrics_while_writing_valid_rows(payments, tmp_path):
    monitor = RuleMonitor(payments, RULES, highest="max(id)")
    monitor.passing.write.parquet(str(tmp_path / "passing"))
    assert monitor.counts() == {"valid_id": (4, 1), "valid_amount": (2, 3)}
    assert monitor.figure("highest") == 3


def test_enforce_rules_raises_with_sample_invalid_row(payments):
    enforce_rules(payments.filter("id = 1"), RULES, "payments")
    with pytest.raises(DataQualityError, match="payments fails valid_amount.*'id': 2"):
        enforce_rules(payments.filter("id <= 2"), RULES, "payments")


def test_duplicate_keys_are_profiled_and_fail_uniqueness_check(payments):
    assert to_sorted_rows(profile_keys(payments, ["id"], where="id < 3")) == [
        (5, 3, 2, 1, 2)
    ]
    assert to_sorted_rows(profile_keys(payments.limit(0), ["id"])) == [(0, 0, 0, 0, 0)]
    require_unique(payments, ["id"], "payments", where="id > 1")
    with pytest.raises(DataQualityError, match="'id': 1, 'record_count': 2"):
        require_unique(payments, ["id"], "payments")


def test_conform_matches_normalized_names_and_fills_missing_columns(spark):
    raw_df = create_literal_df(
        spark,
        [("7", "x", 1), ("seven", "y", 2)],
        "OrderID string, name string, unwanted int",
    )
    conformed_df = conform(
        raw_df,
        {"order_id": "bigint", "title": "string", "due": "timestamp"},
        renamed={"name": "title"},
    )
    assert conformed_df.dtypes == [
        ("order_id", "bigint"),
        ("title", "string"),
        ("due", "timestamp"),
    ]
    assert to_sorted_rows(conformed_df) == [(None, "y", None), (7, "x", None)]


def test_deduplication_keeps_entire_latest_row_by_modified_at_extracted_at_and_record_no(
    spark,
):
    records = [
        (1, None, utc_midnight(2), utc_midnight(3), 1),
        (1, "sent again", utc_midnight(1), utc_midnight(9), 9),
        (2, "earlier extract", utc_midnight(1), utc_midnight(3), 5),
        (2, "earlier record", utc_midnight(1), utc_midnight(4), 2),
        (2, "wins", utc_midnight(1), utc_midnight(4), 3),
        (2, "wins", utc_midnight(1), utc_midnight(4), 3),
    ]
    schema = (
        "id int, v string, modified_at timestamp, extracted_at timestamp, record_no int"
    )
    df = create_literal_df(spark, records, schema)
    assert to_sorted_rows(get_latest_records(df, ["id"]), ["id", "v"]) == [
        (1, None),
        (2, "wins"),
    ]
    latest_df = get_latest_with_version_count(df, ["id"])
    assert to_sorted_rows(latest_df, ["id", "v", "version_count"]) == [
        (1, None, 2),
        (2, "wins", 3),
    ]


def test_lookup_join_keeps_unmatched_rows_and_never_matches_null_keys(spark, payments):
    lookup_df = create_literal_df(
        spark, [(1, "one"), (None, "nobody")], "id int, name string"
    )
    actual = to_sorted_rows(join_lookup(payments, lookup_df, ["id"]), ["id", "name"])
    assert actual == [(None, None), (1, "one"), (1, "one"), (2, None), (3, None)]


def test_as_of_join_matches_version_effective_at_event_time(spark):
    versions = [
        (1, "first", utc_midnight(3), utc_midnight(5)),
        (1, "second", utc_midnight(5), utc_midnight(7)),
        (1, "current", utc_midnight(9), None),
    ]
    history_df = create_literal_df(
        spark, versions, "id int, name string, start_at timestamp, end_at timestamp"
    )
    expected = [
        (1, None, None),
        (1, utc_midnight(1), "first"),
        (1, utc_midnight(4), "first"),
        (1, utc_midnight(5), "second"),
        (1, utc_midnight(7), None),
        (1, utc_midnight(12), "current"),
        (2, utc_midnight(4), None),
    ]
    events_df = create_literal_df(
        spark, [row[:2] for row in expected], "id int, happened_at timestamp"
    )
    assert (
        to_sorted_rows(join_as_of(events_df, history_df, "id", "happened_at", ["name"]))
        == expected
    )


def test_applying_changes_syncs_target_with_snapshot(spark):
    schema = "id int, v string, seen int"
    target_df = create_literal_df(
        spark, [(1, None, 0), (2, "a", 0), (3, "gone", 0), (5, "a", 0)], schema
    )
    snapshot_df = create_literal_df(
        spark, [(1, None, 1), (2, None, 1), (4, None, None), (5, "A", 1)], schema
    )
    changes_df = compute_changes(target_df, snapshot_df, ["id"], ignore=["seen"])
    assert to_sorted_rows(changes_df, ["id", "action"]) == [
        (2, "update"),
        (3, "delete"),
        (4, "insert"),
        (5, "update"),
    ]
    assert to_sorted_rows(apply_changes(target_df, changes_df, ["id"])) == [
        (1, None, 0),
        (2, None, 1),
        (4, None, None),
        (5, "A", 1),
    ]


def test_ties_share_rank_but_get_distinct_top_n_positions(spark):
    scores_df = create_literal_df(
        spark, [("d", None), ("c", 1), ("b", 5), ("a", 5)], "name string, score int"
    )
    assert [row.place for row in rank_rows(scores_df, ["score DESC"]).collect()] == [
        1,
        1,
        3,
        4,
    ]
    assert top_n(scores_df, ["score DESC", "name"], 3).collect() == [
        (1, "a", 5),
        (2, "b", 5),
        (3, "c", 1),
    ]
