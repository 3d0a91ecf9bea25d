"""Test that table writes are atomic and that each export supersedes the previous one."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from starloom.errors import DataQualityError, NotLoadedError
from starloom.operators.frames import create_literal_df
from starloom.operators.uniqueness import require_unique
from starloom.session import CHECKPOINT_DIR, materialized, create_scratch_folder
from starloom.sources.extracts import Extracts
from starloom.sources.files import CommitLog, Location
from starloom.sources.merge import IDS_PER_RANGE, merge_snapshot
from starloom.sources.table import Table
from starloom.sources.warehouse import (
    current_generation,
    new_generation,
    superseded_folders,
)
from tests.archives import write_archive
from tests.comparison import assert_same_rows, to_sorted_rows

SCHEMA = "id bigint, v string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def test_reading_unwritten_table_raises_not_loaded_error(table):
    with pytest.raises(NotLoadedError):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table, tmp_path):
    table.replace(create_literal_df(spark, [(1, "old")], SCHEMA))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id", "'new' AS v"))
    assert to_sorted_rows(snapshot_df) == [(1, "old")]
    assert to_sorted_rows(Table(spark, table.location.path).read()) == [(1, "new")]
    (superseded_path,) = superseded_folders(spark, str(tmp_path))
    assert to_sorted_rows(spark.read.parquet(superseded_path)) == [(1, "old")]


def test_failed_or_rejected_write_leaves_data_and_metadata_unchanged(spark, table):
    table.replace(create_literal_df(spark, [(1, "kept")], SCHEMA), {"step": 1})
    with pytest.raises(Exception, match="halfway"):
        table.append(
            spark.range(9).selectExpr(
                "id", "if(id = 8, raise_error('halfway'), 'x') AS v"
            ),
            {"step": 2},
        )
    with pytest.raises(DataQualityError):
        duplicate_keys_df = create_literal_df(spark, [(2, "a"), (2, "b")], SCHEMA)
        table.replace(
            duplicate_keys_df,
            {"step": 3},
            check=lambda df: require_unique(df, ["id"], "the table"),
        )
    assert (to_sorted_rows(table.read()), table.notes) == ([(1, "kept")], {"step": 1})


def test_append_supports_schema_evolution_and_incremental_reads(spark, table):
    table.append(create_literal_df(spark, [(1,)], "id bigint"), {"step": 1})
    table.append(
        create_literal_df(spark, [(2.5, "new")], "id double, v string"), {"step": 2}
    )
    assert to_sorted_rows(table.read()) == [(1.0, None), (2.5, "new")]
    assert (to_sorted_rows(table.read(appended_after=1)), table.notes_after(1)) == (
        [(2.5, "new")],
        [{"step": 2}],
    )


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    first_writer, second_writer = (
        CommitLog(Location(spark, str(tmp_path))) for _ in range(2)
    )
    for version in range(11):
        first_writer.add({"number": version + 1}, after=version)
    with pytest.raises(FileExistsError):
        second_writer.add({}, after=10)
    assert second_writer.read(second_writer.latest()) == {"number": 11}


def test_merge_rewrites_only_changed_key_ranges_and_is_idempotent(spark, table):
    step = IDS_PER_RANGE // 25
    initial_df = spark.range(0, 100 * step, step).selectExpr("id", "'same' AS v")
    merge_snapshot(table, initial_df, ["id"])
    unchanged_files = set(table.read({"1", "2", "3"}).inputFiles())
    snapshot_df = initial_df.filter(f"id > {step}").union(
        create_literal_df(spark, [(step, "changed"), (100 * step, "new")], SCHEMA)
    )

    changes_df = merge_snapshot(table, snapshot_df, ["id"])
    assert to_sorted_rows(changes_df, ["id", "action"]) == [
        (0, "delete"),
        (step, "update"),
        (100 * step, "insert"),
    ]
    assert_same_rows(table.read(), snapshot_df)
    assert unchanged_files and set(table.read().inputFiles()) == unchanged_files | set(
        table.read({"0", "4"}).inputFiles()
    )
    assert not [
        file
        for file in Path(table.location.path).glob("versions/*.json")
        if ".parquet" in file.read_text()
    ]

    version = table.version
    assert merge_snapshot(table, snapshot_df, ["id"]).isEmpty()
    assert table.version == version


def test_generation_becomes_current_only_when_complete(spark, tmp_path):
    folder = str(tmp_path)
    with new_generation(spark, folder) as first_generation:
        assert current_generation(spark, folder) == folder
    with pytest.raises(RuntimeError), new_generation(
        spark, folder
    ) as failed_generation:
        Path(failed_generation).mkdir()
        raise RuntimeError("stopped")
    assert current_generation(spark, folder) == first_generation
    assert superseded_folders(spark, folder) == [failed_generation]


def test_small_source_preview_returns_all_rows_including_duplicates_and_nulls(
    spark, tmp_path
):
    rows = [
        {"customerid": 1, "record_no": 1},
        {"customerid": 1, "record_no": 1},
        {"record_no": 2},
    ]
    preview_df = Extracts(
        spark, write_archive(tmp_path, {"raw_customer": rows})
    ).preview("sales.customer")
    assert to_sorted_rows(preview_df, ["customerid", "record_no"]) == [
        (None, 2),
        (1, 1),
        (1, 1),
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").startswith(
        spark.conf.get(CHECKPOINT_DIR)
    )


def test_materialized_files_are_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        file = Location(spark, df.inputFiles()[0])
        assert file.exists() and df.count() == 3
    assert not file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(cluster_session, "test")
