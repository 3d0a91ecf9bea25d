"""Test end-to-end warehouse runs on dirty data, comparing each table with reference SQL over the same rows."""

import pytest

from starloom.cli import main
from starloom.errors import DataQualityError
from starloom.gold.fact import FACT
from starloom.marts.order_lines import ALL_DIMENSIONS, ORDER_LINES
from starloom.plans.daily import load_and_publish
from starloom.plans.run_log import MARTS
from starloom.reports.datasets import DATASETS
from starloom.silver.quality import QUARANTINE
from starloom.silver.tables import SILVER_TABLES
from starloom.sources.warehouse import Warehouse, superseded_folders
from tests.archives import (
    EXTRACT_TIMES,
    write_jsonl_file,
    only,
    generate_dirty_rows,
    write_archive,
)
from tests.comparison import SqlResults

ROWS = generate_dirty_rows(seed=5)
DERIVED_TABLES = (*SILVER_TABLES, *ALL_DIMENSIONS, FACT, *MARTS)


def is_late_arriving(row):
    """Return whether the row is in the subset of the second extract that arrives after the third is loaded."""
    return row["extracted_at"] == EXTRACT_TIMES[1] and row["record_no"] % 3 == 0


def test_daily_job_publishes_only_when_all_checks_pass(spark, tmp_path, capsys):
    archive = write_archive(tmp_path / "archive", ROWS)
    landing = tmp_path / "landing"
    folder = str(tmp_path / "store")
    assert main(["export", archive, str(landing), "--files", "1"], spark) == 0
    new_record = {
        "specialofferid": 777,
        "productid": 1,
        "modifieddate": "2020-01-01T00:00:00.000Z",
    }
    write_jsonl_file(landing / "sales.specialofferproduct", [new_record])
    assert main(["daily", str(landing), folder], spark) == 0
    warehouse = Warehouse(spark, folder)
    assert (
        warehouse["silver_sales_special_offer_product"]
        .filter("special_offer_id = 777")
        .count()
        == 1
    )
    assert main(["quarantine", folder], spark) == 0
    assert (
        warehouse[QUARANTINE].count()
        == SqlResults(archive)["rejected_source_rows"].num_rows
    )
    published_versions = warehouse.versions([*DATASETS, *SILVER_TABLES])
    assert all(published_versions.values())

    warehouse.table(ORDER_LINES).replace(
        warehouse[ORDER_LINES].filter("sales_order_id % 2 = 0")
    )
    with pytest.raises(DataQualityError, match="check_order_line_mart"):
        load_and_publish(spark, str(landing), folder)
    assert warehouse.versions(published_versions) == published_versions
    assert main(["superseded", folder], spark) == 0
    assert f"{folder}/{ORDER_LINES}/data/" in capsys.readouterr().out

    # A second export duplicates every row under new file names.
    assert main(["export", archive, str(landing), "--files", "1"], spark) == 0
    header_count = len(ROWS["raw_order_header"])
    with pytest.raises(
        DataQualityError,
        match=f"has {2 * header_count} rows for {header_count} source lines",
    ):
        load_and_publish(spark, str(landing), folder)
    assert warehouse.versions(published_versions) == published_versions
