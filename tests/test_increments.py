"""Incremental loads read and write only the affected partitions, without broadcast joins or prior clustering."""

from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from starloom.gold.dimensions import PRODUCT, VERSIONED_DIMENSIONS
from starloom.gold.fact import FACT, load_fact
from starloom.plans.on_demand import OnDemandTables
from starloom.session import configure_session
from starloom.silver.tables import ORDER_DETAIL, ORDER_HEADER, SPECIAL_OFFER
from starloom.sources.extracts import Extracts
from starloom.sources.files import file_stream_reader
from starloom.sources.merge import IDS_PER_RANGE
from starloom.sources.table import Table
from starloom.streaming import monthly_sales
from tests.archives import (
    EXTRACT_TIMES,
    write_landing_files,
    make_order_header,
    build_extract_rows,
    make_order_line,
    make_offer,
    only,
    make_product,
    write_archive,
)
from tests.comparison import to_sorted_rows

FEBRUARY, APRIL, _, AUGUST = EXTRACT_TIMES
OLD, WAITING, RECENT = (range_index * IDS_PER_RANGE + 1 for range_index in range(3))

# Three synthetic orders in separate ID ranges. August corrects the third and adds the late-arriving offer for the second.
ROWS = build_extract_rows(
    {
        "raw_order_header": [
            (FEBRUARY, make_order_header(order_id, month=1))
            for order_id in (OLD, WAITING, RECENT)
        ],
        "raw_order_detail": [
            (FEBRUARY, make_order_line(OLD, 1, linetotal=1.0)),
            (FEBRUARY, make_order_line(WAITING, 1, linetotal=10.0, specialofferid=2)),
            (FEBRUARY, make_order_line(RECENT, 1, linetotal=100.0)),
            (AUGUST, make_order_line(RECENT, 1, linetotal=200.0)),
        ],
        "raw_product": [
            (FEBRUARY, make_product(7, "Hoe")),
            (APRIL, make_product(7, "Spade")),
            (AUGUST, make_product(7, "Shovel")),
        ],
        "raw_special_offer": [(FEBRUARY, make_offer(1)), (AUGUST, make_offer(2))],
    }
)


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("archive"), ROWS)


@pytest.fixture
def large(spark):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@contextmanager
def unreadable(df):
    """Temporarily corrupt the input files of ``df`` so that any job that reads them fails."""
    original_contents = {
        (file := Path(urlparse(uri).path)): file.read_bytes() for uri in df.inputFiles()
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_fact_merge_skips_partitions_of_unchanged_orders(large, archive):
    tables = OnDemandTables(large, archive).store(*VERSIONED_DIMENSIONS)
    fact_table = tables.before(AUGUST).store(FACT).warehouse.table(FACT)
    unchanged_df = fact_table.read({"0"})
    with unreadable(unchanged_df):
        changes_df = load_fact(tables, fact_table, changed_since=AUGUST)
    assert to_sorted_rows(changes_df, ["sales_order_id", "action"]) == [
        (WAITING, "insert"),
        (RECENT, "update"),
    ]
    assert to_sorted_rows(fact_table.read(), ["sales_order_id", "sales_amount"]) == [
        (OLD, 1),
        (WAITING, 10),
        (RECENT, 200),
    ]
    assert fact_table.read({"0"}).inputFiles() == unchanged_df.inputFiles()


def test_history_merge_skips_partitions_of_closed_versions(large, archive):
    tables = OnDemandTables(large, archive)
    history_table = (
        tables.before(AUGUST).store(PRODUCT.name).warehouse.table(PRODUCT.name)
    )
    closed_df = history_table.read({str(int(APRIL.timestamp()))})
    with unreadable(closed_df):
        for _ in range(2):
            PRODUCT.merge_snapshot(tables, history_table, AUGUST)
    assert to_sorted_rows(
        history_table.read(), ["start_at", "end_at", "product_name"]
    ) == [
        (FEBRUARY, APRIL, "Hoe"),
        (APRIL, AUGUST, "Spade"),
        (AUGUST, None, "Shovel"),
    ]
    assert set(closed_df.inputFiles()) < set(history_table.read().inputFiles())


def test_sales_micro_batch_prunes_partitions_and_recovers_from_partial_failure(
    large, archive, tmp_path, monkeypatch
):
    monthly_table = Table(large, str(tmp_path / "monthly"))
    headers_table, lines_table = (
        Table(large, (monthly_table.location / name).path)
        for name in ("headers", "lines")
    )

    def run_update():
        extracts = Extracts(large, archive)
        streams = (
            file_stream_reader(large)
            .schema(extracts.source(table.source).schema)
            .json(str(tmp_path / table.source))
            for table in (ORDER_HEADER, ORDER_DETAIL, SPECIAL_OFFER)
        )
        monthly_sales.update_monthly_sales(*streams, monthly_table)
        return to_sorted_rows(monthly_table.read(), ["order_count", "net_sales_amount"])

    def simulate_failure(*args):
        raise RuntimeError("stopped")

    write_landing_files(tmp_path, only(ROWS, lambda row: row["extracted_at"] < AUGUST))
    assert run_update() == [(2, 101)]
    write_landing_files(tmp_path, only(ROWS, lambda row: row["extracted_at"] == AUGUST))
    with unreadable(headers_table.read({"0"})), unreadable(lines_table.read({"0"})):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(monthly_sales, "upsert_newest", simulate_failure)
            run_update()
        assert run_update() == [(3, 211)]
    assert to_sorted_rows(lines_table.read(), ["sales_order_id", "line_total"]) == [
        (OLD, 1),
        (WAITING, 10),
        (RECENT, 200),
    ]
