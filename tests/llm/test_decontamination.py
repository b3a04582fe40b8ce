"""Tests for Smith-Waterman alignment and benchmark contamination detection."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from coldframe.llm import decontamination, queries
from coldframe.llm.decontamination import MatchConfig, smith_waterman
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    normalized_words,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted


def reference_alignment_score(a, b):
    scores = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            diagonal = scores[i][j] + (2 if x == y else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    return max(map(max, scores))


def items(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@examples(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=20)] * 2)
def test_smith_waterman_matches_reference(a, b):
    score, a_end, b_end = smith_waterman(np.array(a), np.array(b))
    assert (
        score
        == reference_alignment_score(a, b)
        == reference_alignment_score(a[:a_end], b[:b_end])
    )


@pytest.mark.parametrize("how", [MatchConfig(), MatchConfig(block_bytes=700)])
def test_seeded_search_matches_all_pairs_alignment(spark, how):
    rng = random.Random(5)
    item_texts = [random_text(rng, n) for n in (15, 25, 40, 60)]
    texts = [
        f"{random_text(rng, n * 3)} {apply_random_edits(rng, item_texts[n % 4], n % 7)} {random_text(rng, n % 5)}"
        for n in range(28)
    ] + [random_text(rng, 100) for _ in range(10)]
    scores = [
        (
            doc_id,
            item_id,
            reference_alignment_score(text.split(), item.split()),
            how.needed_score(len(item.split())),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(item_texts)
    ]
    matches_df = decontamination.find_benchmark_matches(
        make_documents(spark, texts), items(spark, item_texts), how
    )
    expected = [row[:3] for row in scores if row[2] >= row[3]]
    assert (
        len(expected) == 28
        and collect_sorted(matches_df.select("doc_id", "item_id", "score")) == expected
    )


def test_handles_edge_cases_and_item_leaked_into_many_documents(spark):
    rng = random.Random(7)
    item = random_text(rng, 20)
    long_text = random_text(rng, 20_000)
    texts = [
        f"{long_text}\n{item.upper()}!",
        None,
        "",
        " ".join(item.split()[:5]),
        item,
        item,
    ]
    docs = make_documents(
        spark, texts + [item] * 50, ids=[0, 1, 2, 3, 3, None] + [9] * 50
    )
    docs = docs.withColumns({name: lit("own") for name in ("text_hash", "row", "leak")})
    benchmark = items(
        spark, [item, item, item, None, "", "ka"], ids=[4, 2, 2, 5, 6, None]
    )
    exact_match = (True, 2, 1.0, 2)
    no_match = (False, 0, 0.0, None, None, None)
    expected = [
        (None, *exact_match, 0, 19),
        (0, *exact_match, 20_000, 20_019),
        *((n, *no_match) for n in (1, 2, 3)),
    ]
    expected += [(3, *exact_match, 0, 19)] + [(9, *exact_match, 0, 19)] * 50
    assert (
        collect_sorted(decontamination.flag_contaminated(docs, benchmark)) == expected
    )
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert collect_sorted(clean_df) == [
        (n, texts[n], "own", "own", "own") for n in (1, 2, 3)
    ]


def test_query_flags_only_documents_containing_benchmark_items(spark, corpus_dir):
    def read_padded_texts(table, id_col):
        rows = read_table_rows(corpus_dir, table, id_col, "text")
        return [
            (row_id, f" {' '.join(normalized_words(text))} ") for row_id, text in rows
        ]

    item_texts = [text for _, text in read_padded_texts("benchmark", "item_id")]
    expected = [
        (n, any(item in text for item in item_texts))
        for n, text in read_padded_texts("documents", "doc_id")
    ]
    result = queries.benchmark_leaks(spark, corpus_dir)
    assert collect_sorted(result.select("doc_id", "contaminated")) == expected


def test_empty_tables(spark):
    assert (
        decontamination.drop_contaminated(
            make_documents(spark, ["a"]), items(spark, [])
        ).count()
        == 1
    )
    assert (
        decontamination.find_benchmark_matches(
            make_documents(spark, []), items(spark, ["a b c"])
        ).count()
        == 0
    )
