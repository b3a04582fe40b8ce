"""Tests for word hashing, salted group aggregates, and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from coldframe.llm.census import group_into_shards
from coldframe.llm.components import connected_components
from coldframe.llm.grouping import with_group_aggregates
from coldframe.llm.staging import staging
from coldframe.llm.stores import resolve_filesystem
from coldframe.llm.texts import WHITESPACE_TABLE, Words, normalize_texts
from coldframe.sources.frames import from_rows
from tests.support import collect_sorted


@examples(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aB\x00é \t\n.", max_size=40), min_size=1, max_size=8)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    words = Words.split(
        *normalize_texts(pa.array(texts, pa.string()), WHITESPACE_TABLE)
    )
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_prose_tokenization_ignores_case_and_unicode_punctuation():
    plain, punctuated = (
        Words.of_prose(pa.array([t])) for t in ("él dijo sí", "«ÉL» dijo—“Sí”。")
    )
    assert plain.hashes().tolist() == punctuated.hashes().tolist()


def test_group_aggregates_match_window_semantics_on_skewed_key(spark, many_partitions):
    df = spark.range(300).withColumn("key", greatest(col("id") - 200, lit(0)))
    aggregated_df = with_group_aggregates(
        df, ["key"], "id", last=(F.max, "id"), n=(F.sum, lit(1))
    )
    expected = [(n, 200, 201) if n <= 200 else (n, n, 1) for n in range(300)]
    assert collect_sorted(aggregated_df.select("id", "last", "n")) == expected


@pytest.mark.parametrize(
    "doc_id, text", [("id", "'copy'"), ("7", "string(id)"), ("7", "'copy'")]
)
def test_shards_stay_balanced_with_duplicate_texts_ids_or_rows(spark, doc_id, text):
    docs = spark.range(3000).selectExpr(f"{doc_id} AS doc_id", f"{text} AS text")
    shards, n_shards = group_into_shards(docs, shard_bytes=4000)
    sizes = [n for _, n in shards.count().collect()]
    assert sum(sizes) == 3000 and max(sizes) < 1.5 * 3000 / n_shards


def test_connected_components_of_shuffled_path_star_and_self_loops(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, n) for n in range(100, 199)),
        (7, 7),
        (500, 500),
    ]
    with staging("test") as stage:
        actual = collect_sorted(
            connected_components(from_rows(spark, edges, "a long, b long"), stage)
        )
    assert actual == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in range(101, 200)
    ]


def test_local_paths_and_file_uris_resolve_to_same_path():
    assert {
        resolve_filesystem(uri)[1] for uri in ("/a b/c", "file:/a b/c", "file:///a b/c")
    } == {"/a b/c"}
