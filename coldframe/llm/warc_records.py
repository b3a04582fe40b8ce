"""Serialize and parse WARC 1.1 records (ISO 28500), uncompressed or as one gzip member each."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO

VERSION = b"WARC/1.1\r\n"
# Magic bytes at the start of a record: the version line, or a gzip header for DEFLATE data.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n"
_TRAILER = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD = re.compile(rb"(?:([!-9;-~]+):|[ \t])(.*)\r\n")
_GZIP_WINDOW = 31
_GZIP_LEVEL = 3
_READ_BYTES = 1 << 13


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_http_headers(content_length: int) -> bytes:
    """Build the HTTP status line and headers for an HTML response."""
    headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    return f"{headers}\r\nContent-Length: {content_length}".encode() + _TRAILER


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting header fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = VERSION + lines.encode() + _BLANK_LINE + block + _TRAILER
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WINDOW) if compress else record


def read_record(
    stream: BinaryIO, with_block: bool = True
) -> tuple[dict[str, str], bytes]:
    """Read one record and return its header fields (with lowercase names) and content block.

    Advances the stream to the next record. Raises :class:`InvalidRecordError` if no valid record
    starts at the current position.
    """
    start = stream.tell()
    is_gzip = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    stream.seek(start)
    if not is_gzip:
        return _read_uncompressed_record(stream, with_block)
    decompressed = io.BytesIO(_inflate(stream))
    record = _read_uncompressed_record(decompressed, with_block)
    if decompressed.read(1):
        raise InvalidRecordError("a gzip member holds more than one record")
    return record


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return a record's content block with any leading HTTP headers removed."""
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(_TRAILER)[2] if is_http else block


def _read_uncompressed_record(
    stream: BinaryIO, with_block: bool
) -> tuple[dict[str, str], bytes]:
    if not _VERSION_LINE.fullmatch(stream.read(len(VERSION))):
        raise InvalidRecordError("no version line")
    fields, name = {}, ""
    for line in iter(stream.readline, _BLANK_LINE):
        if not (match := _FIELD.fullmatch(line)):
            raise InvalidRecordError("a malformed header line")
        value = match[2].strip().decode(errors="replace")
        if match[1]:
            fields[name := match[1].decode().lower()] = value
        else:
            fields[name] = f"{fields.get(name, '')} {value}"
    if not re.fullmatch("[0-9]{1,12}", fields.get("content-length", "")):
        raise InvalidRecordError("no content length")
    # Check the trailer first to avoid allocating memory for an invalid Content-Length.
    start = stream.tell()
    length = int(fields["content-length"])
    stream.seek(start + length)
    if stream.read(len(_TRAILER)) != _TRAILER:
        raise InvalidRecordError("the block does not end where its length says")
    if not with_block:
        return fields, b""
    stream.seek(start)
    return fields, stream.read(length + len(_TRAILER))[:length]


def _inflate(stream: BinaryIO) -> bytearray:
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise InvalidRecordError("a gzip member is cut off")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise InvalidRecordError(str(error)) from error
        if not PLAIN_MAGIC.startswith(content[: len(PLAIN_MAGIC)]):
            raise InvalidRecordError("a gzip member holds something else")
    stream.seek(stream.tell() - len(decompressor.unused_data))
    return content
