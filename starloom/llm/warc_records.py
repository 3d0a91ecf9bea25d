"""Encode WARC 1.1 records and read them sequentially from a stream, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

LINE_END = b"\r\n"
BLANK_LINE = b"\r\n\r\n"
GZIP_FRAMING = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
READ_BYTES = 1 << 14

INTACT = "ok"
BROKEN_GZIP = "broken_gzip"
TRUNCATED = "truncated"
TOO_LARGE = "too_large"
BAD_FRAMING = "bad_framing"
BAD_DIGEST = "bad_digest"


class WarcRecord(NamedTuple):
    """A record's byte range in its archive, validation status, headers and payload. Header names are lowercase."""

    offset: int
    length: int
    status: str
    headers: Mapping[str, str]
    payload: bytes | None


class CorruptMemberError(Exception):
    """Raised when a gzip member cannot be decompressed. The message is the record's status."""


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode one record as a gzip member, adding the block digest and content length headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    lines = (
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    )
    return zlib.compress(
        LINE_END.join(map(str.encode, lines)) + BLANK_LINE + block + BLANK_LINE,
        wbits=GZIP_FRAMING,
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[WarcRecord]:
    """Yield an archive's records, holding one in memory at a time. After a corrupt member, resume at the next."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        try:
            content, buffer = _inflate(stream, buffer, max_record_bytes)
            end, result = stream.tell() - len(buffer), (
                _parse_record(content) if content else None
            )
        except CorruptMemberError as error:
            end, buffer, result = (
                _seek_member(stream, offset + 1),
                b"",
                (str(error), {}, None),
            )
        if result:
            yield WarcRecord(offset, end - offset, *result)
        offset = end


def _inflate(stream: BinaryIO, buffer: bytes, limit: int) -> tuple[bytes, bytes]:
    """Decompress the gzip member that starts with ``buffer``; return its content and any bytes read past its end."""
    decompressor = zlib.decompressobj(GZIP_FRAMING)
    content = bytearray()
    while buffer:
        try:
            content += decompressor.decompress(buffer, limit + 1 - len(content))
        except zlib.error as error:
            raise CorruptMemberError(BROKEN_GZIP) from error
        if len(content) > limit:
            raise CorruptMemberError(TOO_LARGE)
        if decompressor.eof:
            return bytes(content), decompressor.unused_data
        buffer = stream.read(READ_BYTES)
    raise CorruptMemberError(TRUNCATED)


def _seek_member(stream: BinaryIO, start: int) -> int:
    """Seek to the first gzip magic bytes at or after ``start``, or to EOF if there are none; return the offset."""
    stream.seek(start)
    buffer = b""
    while GZIP_MAGIC not in buffer:
        if not (chunk := stream.read(READ_BYTES)):
            return stream.tell()
        buffer = buffer[1 - len(GZIP_MAGIC) :] + chunk
    return stream.seek(stream.tell() - len(buffer) + buffer.index(GZIP_MAGIC))


def _parse_record(content: bytes) -> tuple[str, Mapping[str, str], bytes | None]:
    raw_headers, _, body = content.partition(BLANK_LINE)
    unfolded = raw_headers.replace(LINE_END + b" ", b" ").replace(
        LINE_END + b"\t", b" "
    )
    version, *lines = unfolded.decode(errors="replace").split(LINE_END.decode())
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if not (
        version.startswith("WARC/")
        and length.isdecimal()
        and body[int(length) :] == BLANK_LINE
    ):
        return BAD_FRAMING, headers, None

    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    # A revisit's payload digest describes another record's payload, so it cannot be verified here.
    is_revisit = headers.get("warc-type") == "revisit"
    is_valid = _verify_digest(block, headers.get("warc-block-digest", "")) and (
        is_revisit or _verify_digest(payload, headers.get("warc-payload-digest", ""))
    )
    return (
        INTACT if is_valid else BAD_DIGEST,
        headers,
        payload if is_valid and not is_revisit else None,
    )


def _verify_digest(data: bytes, labelled_digest: str) -> bool:
    """Check data against a hex or Base32 digest. Missing digests and unsupported algorithms are treated as valid."""
    label, _, expected = labelled_digest.lower().partition(":")
    if (algorithm := label.replace("-", "")) not in DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    return (
        expected == digest.hex()
        or expected.rstrip("=") == base64.b32encode(digest).decode().rstrip("=").lower()
    )
