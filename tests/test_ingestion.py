"""Tests for exactly-once ingestion of JSON lines into bronze tables, including malformed records."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from starloom.errors import DataQualityError
from starloom.sources.json_lines import profile_lines, read_lines
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse
from starloom.streaming.discovery import discover_schemas
from starloom.streaming.ingestion import ingest, stored_types, verify_counts
from tests.archives import utc_midnight, write_jsonl_file
from tests.comparison import to_sorted_rows


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def bronze(spark, tmp_path):
    return Table(spark, str(tmp_path / "bronze"))


def set_modified_time(path, modified_at):
    os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
    return path


def test_ingests_only_new_files_regardless_of_modification_time(landing, bronze):
    first_file = write_jsonl_file(landing, [{"id": 1}, {"id": 1}])
    ingest(str(landing), bronze, run_no=1)
    late_file = set_modified_time(
        write_jsonl_file(landing / "subfolder", [{"id": 2}]), utc_midnight(1)
    )
    ingest(str(landing), bronze, run_no=2)
    ingest(str(landing), bronze, run_no=3)

    bronze_df = bronze.read().selectExpr(
        "id", "ingest_run", "substring_index(source_file_name, '/', -1)"
    )
    assert to_sorted_rows(bronze_df) == [
        (1, 1, first_file.name),
        (1, 1, first_file.name),
        (2, 2, late_file.name),
    ]
    assert verify_counts(str(landing), bronze) == (3, 3, 3)


@pytest.mark.parametrize("after_the_write", [False, True])
def test_interrupted_run_recovers_without_data_loss_or_duplicates(
    spark, landing, bronze, after_the_write
):
    class FailingTable(Table):
        def append(self, df, notes=None):
            if after_the_write or notes["batch_id"] == 0:
                super().append(df, notes)
            if notes["batch_id"] == 1:
                raise RuntimeError("stopped")

    for record_id in range(3):
        write_jsonl_file(landing, [{"id": record_id}])
    with pytest.raises(StreamingQueryException, match="stopped"):
        ingest(
            str(landing), FailingTable(spark, bronze.location.path), files_per_batch=1
        )
    ingest(str(landing), bronze)
    assert to_sorted_rows(bronze.read(), ["id"]) == [(0,), (1,), (2,)]


def test_schema_evolution_adds_columns_and_widens_types(landing, bronze):
    write_jsonl_file(
        landing, [{"id": 1, "price": 5, "code": 7, "dropped": True, "unset": None}]
    )
    ingest(str(landing), bronze)
    write_jsonl_file(
        landing,
        [
            {
                "ID": 2,
                "price": 5.5,
                "code": "x7",
                "dropped": None,
                "unset": 3,
                "added": "",
            }
        ],
    )
    ingest(str(landing), bronze)

    expected_types = {
        "id": "bigint",
        "price": "double",
        "code": "string",
        "dropped": "boolean",
        "unset": "bigint",
    }
    assert stored_types(bronze) == {**expected_types, "added": "string"}
    rows = to_sorted_rows(bronze.read(), [*expected_types, "added"])
    assert rows == [(1, 5.0, "7", True, None, None), (2, 5.5, "x7", None, 3, "")]


def test_preserves_malformed_records_and_unusual_fields(landing, bronze):
    # The second line is deliberately truncated.
    special_names_record = {"id": 4, "a.b `c`": 1, "ingest_run": "theirs"}
    write_jsonl_file(
        landing,
        [
            {"id": 1, "nested": {"a": [1]}},
            '{"id": 2, "cut',
            "",
            "  ",
            "{}",
            special_names_record,
        ],
    )
    ingest(str(landing), bronze)
    assert to_sorted_rows(
        bronze.read(), ["unparsed_line", "id", "nested", "a.b `c`", "raw_ingest_run"]
    ) == [
        (None, None, None, None, None),
        (None, 1, '{"a":[1]}', None, None),
        (None, 4, None, 1, "theirs"),
        ('{"id": 2, "cut', None, None, None, None),
    ]
    assert verify_counts(str(landing), bronze).passed


def test_count_check_fails_when_bronze_lags_source(landing, bronze):
    write_jsonl_file(landing, [{"id": 1}])
    ingest(str(landing), bronze)
    write_jsonl_file(landing, [{"id": 2}, {"id": 3}])
    assert not verify_counts(str(landing), bronze, enforce=False).passed
    with pytest.raises(DataQualityError, match="bronze has 1 rows for 3 source lines"):
        verify_counts(str(landing), bronze)


def test_count_check_includes_files_from_previous_runs(landing, bronze):
    old_file = set_modified_time(
        write_jsonl_file(landing, [{"id": 1}]), utc_midnight(1)
    )
    ingest(str(landing), bronze, run_no=1)
    write_jsonl_file(landing, [{"id": 2}, {"id": 3}])
    ingest(str(landing), bronze, run_no=2)
    assert verify_counts(str(landing), bronze) == (3, 3, 3)

    old_file.unlink()
    with pytest.raises(DataQualityError, match="bronze has 3 rows for 2 source lines"):
        verify_counts(str(landing), bronze)


def test_discovery_infers_schema_from_all_lines_and_persists_it(spark, landing):
    write_jsonl_file(
        landing / "a.b",
        [{"n": 1, "x": 1, "t": "2023-01-01", "mixed": 1, "record_no": 1}] * 50,
    )
    write_jsonl_file(
        landing / "a.b",
        [
            {
                "n": 2,
                "x": 1.0,
                "mixed": True,
                "rare": False,
                "digits": "12",
                "never": None,
            }
        ],
    )
    warehouse = Warehouse.scratch(spark)
    discovered_columns = to_sorted_rows(
        discover_schemas(str(landing), warehouse, ["a.b"]),
        ["column_name", "data_type", "value_count"],
    )
    assert discovered_columns == [
        ("digits", "string", 1),
        ("mixed", "string", 51),
        ("n", "bigint", 51),
        ("rare", "boolean", 1),
        ("t", "string", 50),
        ("x", "double", 51),
    ]
    bronze_types = stored_types(warehouse.table("bronze_a_b"))
    assert bronze_types == {
        "record_no": "bigint",
        **{name: data_type for name, data_type, _ in discovered_columns},
    }
    assert bronze_types == profile_lines(read_lines(spark, str(landing / "a.b"))).types
