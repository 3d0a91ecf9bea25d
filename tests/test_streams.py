"""Test that streaming jobs match the batch results regardless of arrival order, batching and restarts."""

import random
from pathlib import Path

import pytest

from starloom.cli import main
from starloom.silver.cleaning import RULE_COUNTS
from starloom.silver.tables import ORDER_DETAIL, ORDER_HEADER, SPECIAL_OFFER
from starloom.sources.catalog import LINEAGE, INGESTION_METADATA_EXPRS
from starloom.sources.extracts import Extracts
from starloom.sources.files import file_stream_reader
from starloom.sources.table import Table
from starloom.streaming.cleaning import clean_stream
from starloom.streaming.monthly_sales import update_monthly_sales
from starloom.streaming.orders import upsert_orders
from tests.archives import write_landing_files, only, generate_dirty_rows, write_archive
from tests.comparison import SqlResults, assert_same_rows, to_sorted_rows

ROWS = generate_dirty_rows(seed=3)
DELIVERY_COUNT = 3


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("archive"), ROWS)


@pytest.fixture(scope="module")
def expected(archive):
    return SqlResults(archive)


@pytest.fixture
def replay(spark, archive, tmp_path):
    """Return a function that runs a job after each out-of-order delivery and forces a replay of the second batch."""

    def read_stream(source):
        schema = Extracts(spark, archive).source(source).schema
        return (
            file_stream_reader(spark)
            .schema(schema)
            .json(str(tmp_path / source))
            .selectExpr("*", *INGESTION_METADATA_EXPRS)
        )

    def run(job, *table_specs):
        target_path = str(tmp_path / "target")
        for batch_id in range(DELIVERY_COUNT):
            write_landing_files(
                tmp_path,
                only(
                    ROWS, lambda row, index=batch_id: get_delivery_index(row) == index
                ),
            )
            job(
                *(read_stream(spec.source) for spec in table_specs),
                Table(spark, target_path),
            )
            if batch_id == 1:
                delete_checkpoint_commit(target_path, batch_id)
        return Table(spark, target_path)

    return run


def get_delivery_index(row):
    return random.Random(row["record_no"]).randrange(DELIVERY_COUNT)


def delete_checkpoint_commit(target_path, batch_id):
    """Delete a batch's commit files to simulate a crash between its write and its checkpoint commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(target_path, "checkpoint", "commits", name).unlink()


def test_clean_stream_appends_valid_rows_exactly_once_and_accumulates_rule_counts(
    replay, expected
):
    silver = replay(
        lambda raw_df, target: clean_stream(raw_df, ORDER_DETAIL, target), ORDER_DETAIL
    )
    assert_same_rows(
        silver.read().dropna(subset=list(LINEAGE)).drop(*LINEAGE),
        expected[ORDER_DETAIL.name],
    )
    expected_metrics = to_sorted_rows(expected["expectation_metrics"])
    assert silver.notes[RULE_COUNTS] == {
        rule: counts
        for name, rule, *counts in expected_metrics
        if name == ORDER_DETAIL.name
    }


def test_upsert_orders_keeps_latest_header_per_order(replay, expected):
    assert_same_rows(
        replay(upsert_orders, ORDER_HEADER).read(), expected["latest_order_headers"]
    )
