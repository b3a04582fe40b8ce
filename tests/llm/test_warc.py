"""Tests for WARC archives: round trips, record format, and false record boundaries."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from coldframe.llm import queries, warc
from coldframe.llm.warc_records import format_record
from coldframe.sources.frames import from_rows
from tests.llm.support import sort_rows, random_text, read_table_rows
from tests.support import collect_sorted

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic WARC record to embed in payloads.
DECOY_RECORD = format_record(
    {"WARC-Type": "response", "WARC-Page-ID": 666}, b"decoy", compress=False
)


def expected_records(pages, min_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        ]
        canonical_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = canonical_id != page_id and len(payload) >= min_bytes
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_reference


@pytest.mark.parametrize("compress, min_bytes", [(False, 0), (True, 3)])
def test_edge_case_pages_round_trip_with_small_splits(
    spark, tmp_path, compress, min_bytes
):
    bodies = [
        None,
        "",
        "é",
        "<p>same</p>",
        DECOY_RECORD.decode() * 40,
        random_text(random.Random(1), 3000),
    ]
    pages = [(n, f"http://a.example/{n}", bodies[n % 6]) for n in range(15)]
    pages += [
        pages[14],
        pages[3],
        (None, None, "é"),
        (20, "http://a.example/\r\nX: 1", "\r\n\r\n"),
    ]
    pages_df = from_rows(spark, pages, PAGES_SCHEMA).withColumn("payload", lit("own"))
    output_dir = str(tmp_path / "web pages")
    warc.write_archives(pages_df, output_dir, compress, min_bytes)
    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, output_dir, split_bytes=997)
    )
    assert collect_sorted(resolved_df.drop("url")) == sort_rows(
        expected_records(pages, min_bytes)
    )
    urls = {row.page_id: row.url for row in resolved_df.collect()}
    assert urls[None] is None and urls[20] == "http://a.example/%0D%0AX:%201"
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, output_dir)


@pytest.mark.parametrize("name, split_bytes", [("a.warc", 64), ("a.warc.gz", 500)])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, name, split_bytes):
    def maybe_compress(record):
        return gzip.compress(record, compresslevel=0) if name.endswith("gz") else record

    oversized_record_header = b"WARC/1.1\r\nContent-Length: 99999999\r\n\r\n"
    blocks = [
        maybe_compress(DECOY_RECORD) * (n % 5) + oversized_record_header
        for n in range(40)
    ]
    # This decoy ends with its enclosing record, so its end offset is the start of a real record.
    blocks[7] = DECOY_RECORD[:-4]
    records = [
        format_record({"WARC-Page-ID": n}, block, False)
        for n, block in enumerate(blocks)
    ]
    (tmp_path / name).write_bytes(b"".join(map(maybe_compress, records)))
    records_df = warc.read_archives(spark, str(tmp_path), split_bytes)
    assert collect_sorted(records_df.select("page_id", "payload")) == list(
        enumerate(blocks)
    )


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes((DECOY_RECORD * 3)[:-6])
    with pytest.raises(
        PythonException, match=f"damaged at offset {2 * len(DECOY_RECORD)}"
    ):
        warc.read_archives(spark, str(tmp_path), split_bytes=100).collect()


def test_written_records_conform_to_warc_spec(spark, tmp_path):
    pages_df = from_rows(spark, [(1, "http://a.example/", "é")], PAGES_SCHEMA)
    warc.write_archives(pages_df, str(tmp_path / "out"))
    (archive,) = (tmp_path / "out").iterdir()
    header, block = gzip.decompress(archive.read_bytes()).split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert (
        version == "WARC/1.1"
        and {"WARC-Record-ID", "WARC-Date", "WARC-Type"} < fields.keys()
    )
    assert block[int(fields["Content-Length"]) - 2 :] == "é\r\n\r\n".encode()


def test_round_trip_query_resolves_each_page_payload(spark, corpus_dir):
    pages = read_table_rows(corpus_dir, "pages", "page_id", "url", "html")
    result_df = queries.warc_round_trip(spark, corpus_dir).drop("url")
    assert collect_sorted(result_df) == sort_rows(expected_records(pages))


def test_empty_table(spark, tmp_path):
    warc.write_archives(from_rows(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))
    assert (
        warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "out"))).count()
        == 0
    )
