"""Test WARC round trips, gzip compatibility and corruption reporting. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from starloom.llm.warc import (
    index_records,
    parse_page_id,
    read_archives,
    write_archives,
)
from starloom.llm.warc_records import encode_record, read_records
from starloom.operators.frames import create_literal_df
from tests.comparison import to_sorted_rows
from tests.llm.samples import collect_by_id

# The third page mimics WARC record framing. The last is large enough that its gzip size field ends in a nonzero byte.
PAGES = {
    9: "é" * 50,
    -3: "é" * 50,
    4: "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    5: "x" * 99,
    6: "x" * 99,
    7: None,
    8: "",
    10: "long " * 3_400_000,
}


def make_pages_df(spark, rows):
    df = create_literal_df(spark, rows, "page_id long, url string, html string")
    return df.selectExpr("*", "'extra' AS digest", "'extra' AS original")


def encode_resource_record(block, **headers):
    return encode_record({"WARC-Type": "resource", **headers}, block)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "two words"
    rows = [
        (page_id, "http://a.test/ü x\r\nWARC-Type: no" if html else None, html)
        for page_id, html in PAGES.items()
    ]
    write_archives(
        make_pages_df(spark, [*rows, rows[0], (None, None, "no id")]),
        str(archive_dir),
        records_per_archive=3,
    )
    return archive_dir


@pytest.mark.parametrize("max_fetched_bytes", [1 << 30, 0])
def test_payloads_round_trip_for_fetched_and_streamed_files(
    spark, folder, max_fetched_bytes
):
    records_df = read_archives(spark, str(folder), max_fetched_bytes).withColumn(
        "page_id", parse_page_id("record_id")
    )
    expected = {
        page_id: (
            "ok",
            "http://a.test/%C3%BC%20x%0D%0AWARC-Type:%20no" if html else "about:blank",
            payload,
        )
        for page_id, html in PAGES.items()
        for payload in [None if page_id == 9 else (html or "").encode()]
    }
    assert (
        collect_by_id(records_df, "status", "url", "payload", key="page_id") == expected
    )


def test_revisit_inherits_payload_metadata_unless_original_is_missing(spark, folder):
    records_df = read_archives(spark, str(folder))
    columns = ["status", "payload_bytes", "payload_digest"]
    digest = hashlib.sha256(PAGES[9].encode()).hexdigest()
    assert to_sorted_rows(
        index_records(records_df).filter(parse_page_id("refers_to") == -3), columns
    ) == [("ok", 100, digest)]
    revisits_df = index_records(records_df.filter("record_type = 'revisit'"))
    assert to_sorted_rows(revisits_df, columns) == [("dangling_revisit", None, None)]


def test_archives_are_valid_gzip(folder):
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.glob("*.warc.gz")
    )
    assert content.startswith(b"WARC/1.1\r\n") and content.count(
        b"WARC-Record-ID:"
    ) == len(PAGES)


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "empty"))
    assert index_records(read_archives(spark, str(tmp_path / "empty"))).isEmpty()


def test_reader_reports_each_corruption_type_and_continues():
    valid_record = encode_resource_record(random.Random(1).randbytes(50_000))
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    # Most of these gzip members are intentionally corrupt.
    members = [
        (encode_resource_record(b"body", **{"WARC-Payload-Digest": sha1}), "ok"),
        (
            encode_resource_record(b"other", **{"WARC-Payload-Digest": sha1}),
            "bad_digest",
        ),
        (
            gzip.compress(
                gzip.decompress(encode_resource_record(b"body")).replace(
                    b"body", b"BODY"
                )
            ),
            "bad_digest",
        ),
        (
            gzip.compress(b"WARC/1.0\r\nContent-Length: 3\r\n\r\nbody\r\n\r\n"),
            "bad_framing",
        ),
        (valid_record[:30_000] + b"damage" + valid_record[30_006:], "broken_gzip"),
        (valid_record, "ok"),
        (b"stray bytes", "broken_gzip"),
        (encode_resource_record(bytes(200_000)), "too_large"),
        (valid_record[:-100], "truncated"),
    ]
    archive = b"".join(content for content, _ in members)
    records = read_records(io.BytesIO(archive), max_record_bytes=100_000)
    assert [
        (archive[record.offset :][: record.length], record.status) for record in records
    ] == members
