"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from coldframe.llm import jaccard, queries
from coldframe.llm.census import Totals
from coldframe.llm.pigeonhole import Segments, SimilarityConfig
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    sort_rows,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted


def shingles(text, n):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - n + 1, min(len(words), 1)))
    return {b" ".join(words[start : start + n]) for start in starts}


def brute_force_pairs(rows, n, threshold_pct):
    shingle_sets = [
        (doc_id, shingles(text, n)) for doc_id, text in rows if doc_id is not None
    ]
    for (i, a), (j, b) in combinations(shingle_sets, 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            overlap = len(a & b)
            if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                yield min(i, j), max(i, j), overlap / len(a | b)


def brute_force_groups(rows, n, threshold_pct):
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for a, b, _ in brute_force_pairs(rows, n, threshold_pct):
        low, high = sorted((group_ids[a], group_ids[b]))
        group_ids = {
            doc_id: low if label == high else label
            for doc_id, label in group_ids.items()
        }
    return sort_rows(
        (doc_id, len(shingles(text, n)), group_ids[doc_id]) for doc_id, text in rows
    )


def make_near_duplicates(rng):
    """Generate near-duplicate clusters of varied text lengths and an edit chain with dissimilar ends."""
    texts = [random_text(rng, 80)]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    for size in (1, 3, 6, 12, 25, 50, 90, 200):
        base = random_text(rng, size)
        texts += [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(20)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [30, 50, 80, 90, 100])
def test_similar_pairs_are_candidates_in_both_directions(percent):
    rng = random.Random(percent)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 14))) for _ in range(150)
    ]
    segments = Segments.of(pa.array(texts), SimilarityConfig(1, percent / 100))
    key_counters = [
        Counter(keys.view(np.int64))
        for keys in (segments.keys(), segments.deletion_keys())
    ]
    counts = {
        key: (n, key_counters[1][key])
        for key, n in key_counters[0].items()
        if n + key_counters[1][key] > 1
    }
    totals = Totals(pd.Index(list(counts)), np.array([*counts.values(), (0, 0)]))
    postings = pd.DataFrame(segments.postings(totals))
    joined = postings[postings.probes].merge(postings[postings.indexed], on="key")
    candidates = set(zip(joined.text_x, joined.text_y))
    pairs = [pair[:2] for pair in brute_force_pairs(list(enumerate(texts)), 1, percent)]
    assert pairs and all(
        (a, b) in candidates and (b, a) in candidates for a, b in pairs
    )


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_groups_match_brute_force_on_edge_cases(
    spark, many_partitions, monkeypatch, n, percent
):
    for name in ("SHARD_BYTES", "SUSPECT_SHARD_BYTES", "TILE_BYTES"):
        monkeypatch.setattr(jaccard, name, 8000)
    rng = random.Random(n)
    long_text = random_text(rng, 20_000)
    texts = make_near_duplicates(rng) + [
        None,
        "",
        " \n",
        " \n",
        "A b",
        "a\tB",
        "É",
        "é",
    ]
    rows = list(
        enumerate(texts + [long_text, apply_random_edits(rng, long_text, 50)], -3)
    )
    rows += [
        rows[5],
        (None, long_text),
        (None, None),
        (900, rows[8][1]),
        (900, rows[9][1]),
    ]
    docs = make_documents(spark, *reversed(list(zip(*rows))))
    groups_df = jaccard.similar_groups(docs, SimilarityConfig(n, percent / 100))
    assert collect_sorted(groups_df) == brute_force_groups(rows, n, percent)


def test_similar_pairs_separates_near_and_exact_duplicates(spark):
    texts = make_near_duplicates(random.Random(4))
    pairs_df, duplicates_df = jaccard.similar_pairs(
        make_documents(spark, texts), SimilarityConfig(2, 0.6)
    )
    distinct_rows = [
        (n, text) for n, text in enumerate(texts) if texts.index(text) == n
    ]
    assert collect_sorted(pairs_df) == sorted(brute_force_pairs(distinct_rows, 2, 60))
    first_occurrences = [(n, texts.index(text)) for n, text in enumerate(texts) if text]
    assert collect_sorted(duplicates_df) == [
        (n, first_id) for n, first_id in first_occurrences if first_id < n
    ]


def test_query_matches_brute_force(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    assert collect_sorted(
        queries.jaccard_groups(spark, corpus_dir)
    ) == brute_force_groups(rows, 3, 90)


def test_threshold_is_inclusive_and_first_document_is_kept(spark):
    texts = ["a b c d", "a b c d e", "a b c x y", None, None, "a b c d"]
    conflicting_cols = {
        name: lit(name) for name in ("component_id", "shard", "later", "doc")
    }
    docs = make_documents(spark, texts, ids=[0, 1, 2, 3, 4, 0]).withColumns(
        conflicting_cols
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs, SimilarityConfig(1, 0.8))
    assert collect_sorted(deduplicated_df) == [
        (n, texts[n], *conflicting_cols) for n in (0, 2, 3, 4)
    ]


def test_empty_table(spark):
    assert jaccard.similar_groups(make_documents(spark, [])).count() == 0
