"""Tests for column-wise suffix array construction and substring deduplication against brute force."""

import hashlib
import os
import random
import re
from itertools import compress

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from coldframe.llm import queries, suffix_dedup
from coldframe.llm.bwt import END_MARKER, build_indexes
from coldframe.llm.suffix_dedup import DedupConfig, remove_repeats, find_repeats
from coldframe.llm.texts import flatten
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    sort_rows,
    random_text,
    read_table_rows,
)
from tests.support import get_executed_plan, collect_sorted


def brute_force(rows, min_bytes):
    """Yield each row's id, byte length, duplicate spans and bytes remaining after deduplication."""
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                keep_mask[start : start + min_bytes] = bytes(min_bytes)
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield doc_id, len(data), spans, bytes(compress(data, keep_mask))


def assert_is_index_of(index, strings):
    starts = [sum(map(len, strings[:n])) for n in range(len(strings))]
    suffixes = {
        start + n: s[n:] for start, s in zip(starts, strings) for n in range(len(s))
    }
    positions = index.positions.tolist()[len(strings) :]
    ordered_suffixes = [b""] * len(strings) + [suffixes[pos] for pos in positions]
    assert sorted(positions) == list(suffixes) and ordered_suffixes == sorted(
        ordered_suffixes
    )
    adjacent_pairs = zip([b"", *ordered_suffixes], ordered_suffixes)
    assert index.lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]
    expected_bwt = [
        END_MARKER if pos in starts else b"".join(strings)[pos - 1] for pos in positions
    ]
    assert index.bwt.tolist()[len(strings) :] == expected_bwt


BYTE_STRINGS = st.lists(st.sampled_from([0, 97, 255]), min_size=1, max_size=12).map(
    bytes
)


@examples(deadline=None, database=None)
@given(st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=6), max_size=3))
def test_indexes_match_sorted_suffixes(collections):
    flattened = [flatten(pa.array(strings)) for strings in collections]
    for index, strings in zip(
        build_indexes(flattened, "unused", 1 << 20), collections, strict=True
    ):
        assert_is_index_of(index, strings)


def test_index_build_spills_to_disk_and_cleans_up(tmp_path):
    strings = [b"ab" * 150, b"ba" * 140, b"abc"]
    indexes = build_indexes([flatten(pa.array(strings))], str(tmp_path), memory_bytes=0)
    assert_is_index_of(next(indexes), strings)
    assert len(os.listdir(tmp_path)) == 1
    assert not list(indexes) and not os.listdir(tmp_path)


@pytest.mark.parametrize(
    "how",
    [
        DedupConfig(),
        DedupConfig(
            20, anchor_bytes=5, shard_bytes=9000, hot_fragments=3, memory_bytes=0
        ),
        DedupConfig(7, anchor_bytes=32, shard_bytes=20000),
    ],
)
def test_repeats_match_brute_force_on_edge_cases(
    spark, many_partitions, monkeypatch, settings, how
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    monkeypatch.setattr(suffix_dedup, "_LOCKSTEP_BYTES", 5000)
    rng = random.Random(3)
    passage = random_text(rng, 30)
    long_text = random_text(rng, 6000)
    texts = [
        f"{random_text(rng, n % 7)} {apply_random_edits(rng, passage, n % 3)} {random_text(rng, 9)}"
        for n in range(40)
    ]
    texts += [
        None,
        "",
        "a" * 99,
        "a" * 101,
        "xy" * 400,
        long_text,
        apply_random_edits(rng, long_text, 30),
    ]
    texts += [long_text[:50], long_text[50:100], long_text[200:300]]
    rows = [*zip(rng.sample(range(-5, 200), len(texts)), texts), (None, passage)]
    rows += [(300, random_text(rng, 40))] * 2
    result = find_repeats(
        make_documents(spark, *reversed(list(zip(*rows)))), how
    ).collect()
    actual = [
        (row.doc_id, n, list(map(tuple, spans)), retained)
        for row in result
        for n, _, spans, retained in [row.repeats]
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, how.min_bytes))


def test_query_matches_brute_force_with_single_file_scan(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force(rows, 100)
    ]
    result = queries.repeated_passages(spark, corpus_dir)
    assert collect_sorted(result) == expected
    assert get_executed_plan(result).count("FileScan") == 1


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    texts = ["é0123456789ä", "xĩ0123456789öy", "0123456789", None, ""]
    conflicting_cols = {
        name: lit(name) for name in ("shard", "others", "repeats", "a.b")
    }
    deduplicated_df = remove_repeats(
        make_documents(spark, texts).withColumns(conflicting_cols), DedupConfig(10)
    )
    expected = [(0, texts[0]), (1, "xy"), (3, None), (4, "")]
    assert collect_sorted(deduplicated_df) == [
        (*row, *conflicting_cols) for row in expected
    ]


def test_empty_table_and_only_empty_texts(spark):
    assert find_repeats(make_documents(spark, [])).count() == 0
    assert collect_sorted(remove_repeats(make_documents(spark, [None, ""]))) == [
        (0, None),
        (1, ""),
    ]
