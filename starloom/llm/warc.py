"""Read and write web pages as folders of ``.warc.gz`` archives on any file system that Spark supports."""

from __future__ import annotations

import io
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.concurrency import run_concurrently
from starloom.llm.corpus import CHUNK_BYTES, Columns, select_unique_records, map_chunks
from starloom.llm.warc_records import GZIP_FRAMING, INTACT, encode_record, read_records
from starloom.session import materialize
from starloom.sources.files import Location

ARCHIVE_SUFFIX = ".warc.gz"
RECORD_ID = "<urn:starloom:page:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
DANGLING_REVISIT = "dangling_revisit"

RECORD_SCHEMA = "archive string, offset long, length long, status string, headers map<string, string>, payload binary"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    records_per_archive: int = 10_000,
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new folder.

    The payload is the full HTML in UTF-8, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response record and
    the others get revisit records. A null or empty URL becomes ``about:blank``. Rows with a null id
    are dropped, and the rest are deduplicated by id. Empty input produces a folder with no records.

    Spark's text writer commits the files, so failed or retried tasks leave no partial output. It
    terminates each row with a NUL byte, which doubles as the last byte of the row's gzip member.
    """
    pages = select_unique_records(pages, "html", "url", key="page_id").fillna(
        "", ["html", "url"]
    )
    pages = pages.withColumn("digest", F.sha2("html", 256))
    with_revisits = pages.join(
        _find_revisits(pages, min_revisit_bytes), "page_id", "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = map_chunks(
        with_revisits, partial(_encode_pages, date=date), "member binary", "html"
    )
    writer = members.selectExpr("CAST(member AS string)").write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(folder, compression="none", lineSep="\0")

    part_files = [
        file
        for file in Location(pages.sparkSession, folder).children()
        if file.name.endswith(".txt")
    ]
    run_concurrently(
        pages.sparkSession,
        lambda file: file.rename(file.name.removesuffix(".txt") + ARCHIVE_SUFFIX),
        part_files,
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    max_fetched_bytes: int = 64 << 20,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files under a folder. Each file is read sequentially by one task.

    Each row has the ``archive``, the gzip member's ``offset`` and ``length``, its ``status``, all ``headers``,
    the ``payload`` (null for a revisit), and ``record_type``, ``record_id``, ``url`` and ``refers_to``.
    The status is ``ok`` if the gzip checksum, content length and digests are valid. Otherwise it
    identifies the error and the payload is null; corrupt records are never silently skipped.

    Spark loads files of up to ``max_fetched_bytes`` into memory. Larger files are streamed, which
    requires a file system that PyArrow supports.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, content in (
            file for batch in batches for file in zip(*batch.columns, strict=True)
        ):
            with _open_archive(archive := path.as_py(), content.as_py()) as stream:
                for record in read_records(stream, max_record_bytes):
                    rows.append({"archive": archive, **record._asdict()})
                    buffered_bytes += record.length + len(record.payload or b"")
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
    )
    small_files = files.where(F.col("length") <= max_fetched_bytes).select(
        "path", "content"
    )
    large_files = files.where(F.col("length") > max_fetched_bytes).select(
        "path", F.lit(None).cast("binary")
    )
    header_names = {
        "record_type": "type",
        "record_id": "record-id",
        "url": "target-uri",
        "refers_to": "refers-to",
    }
    records = small_files.union(large_files).mapInArrow(read_partition, RECORD_SCHEMA)
    return records.withColumns(
        {
            column: F.col("headers")[f"warc-{header}"]
            for column, header in header_names.items()
        }
    )


def index_records(records: DataFrame) -> DataFrame:
    """Drop each record's headers and payload, and add ``payload_bytes`` and the SHA-256 ``payload_digest``.

    Revisit records take both values from the record they reference. If no valid record matches the
    referenced id and declared digest, both are null and the status is ``dangling_revisit``.
    """
    payload_stats = F.struct(
        F.length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("digest"),
    )
    with_stats = records.withColumns(
        {"figures": payload_stats, "stated": F.col("headers")["warc-payload-digest"]}
    )
    index = materialize(with_stats.drop("headers", "payload"))
    is_revisit = F.col("record_type").eqNullSafe("revisit") & (
        F.col("status") == INTACT
    )
    originals = index.where("figures.bytes IS NOT NULL").groupBy(
        F.col("record_id").alias("refers_to"), "stated"
    )
    revisits = (
        index.where(is_revisit)
        .drop("figures")
        .join(
            materialize(originals.agg(F.min("figures").alias("figures"))),
            ["refers_to", "stated"],
            "left",
        )
        .withColumn(
            "status",
            F.when(F.col("figures").isNull(), DANGLING_REVISIT).otherwise(INTACT),
        )
    )
    resolved = index.where(~is_revisit).unionByName(revisits)
    return resolved.selectExpr(
        "* EXCEPT (figures, stated)",
        "figures.bytes AS payload_bytes",
        "figures.digest AS payload_digest",
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by ``write_archives``; return null for other id formats."""
    return F.regexp_extract(record_id, RECORD_ID.format(r"(-?\d+)"), 1).try_cast("long")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with a duplicate payload, each with the ``original`` page's id. Only digests are shuffled."""
    digests = materialize(
        pages.where(F.octet_length("html") >= min_bytes).select("page_id", "digest")
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = digests.join(materialize(originals), "digest").where(
        "page_id > original"
    )
    return materialize(duplicates.select("page_id", "original"))


def _encode_pages(chunk: pa.RecordBatch, date: str) -> Columns:
    members = []
    for page in chunk.to_pylist():
        payload = page["html"].encode()
        is_revisit = page["original"] is not None
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": RECORD_ID.format(page["page_id"]),
            "WARC-Date": date,
            "WARC-Target-URI": quote(page["url"], safe=string.punctuation)
            or "about:blank",
            "Content-Type": "application/http; msgtype=response",
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
        }
        if is_revisit:
            headers |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": RECORD_ID.format(page["original"]),
            }
        member = encode_record(
            headers,
            HTTP_HEAD.format(len(payload)).encode() + (b"" if is_revisit else payload),
        )
        # A member ends with the high byte of its uncompressed size. If non-zero (16 MB+), append an empty member.
        members.append(
            (member + zlib.compress(b"", wbits=GZIP_FRAMING) if member[-1] else member)[
                :-1
            ]
        )
    return {"member": members}


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    file_system, file_path = fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )
    return file_system.open_input_file(file_path)
