"""Tests for BM25 search against brute-force scoring of every document."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from coldframe.llm import queries, search
from coldframe.llm.search import RankingConfig, top_k
from coldframe.llm.wand import ShardIndex
from tests.llm.support import (
    make_documents,
    normalized_words,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted


def brute_force_search(docs, query_rows, k):
    doc_terms = [
        (doc_id, Counter(normalized_words(text)))
        for doc_id, text in docs
        if doc_id is not None
    ]
    avg_doc_length = sum(counts.total() for _, counts in doc_terms) / len(doc_terms)
    postings = defaultdict(list)
    for row, (_, counts) in enumerate(doc_terms):
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
        for term, tf in counts.items():
            postings[term].append((row, 2.2 * tf / (tf + length_norm)))
    for query_id, text in query_rows:
        scores = Counter()
        for term, tf in Counter(normalized_words(text)).items():
            doc_freq = len(postings[term])
            idf = math.log(1 + (len(doc_terms) - doc_freq + 0.5) / (doc_freq + 0.5))
            for row, impact in postings[term]:
                scores[row] += tf * idf * impact
        top_hits = sorted(
            (-round(score, 9), doc_terms[row][0]) for row, score in scores.items()
        )[:k]
        for rank, (score, doc_id) in enumerate(top_hits, 1):
            yield query_id, rank, doc_id, pytest.approx(-score)


def as_queries(docs):
    return docs.withColumnRenamed("doc_id", "query_id")


@pytest.mark.parametrize(
    "how", [RankingConfig(3), RankingConfig(5, shard_postings=150)]
)
def test_hits_match_brute_force_on_ties_and_edge_cases(spark, how):
    rng = random.Random(8)
    texts = [random_text(rng, rng.randint(1, 40), "abcd") for _ in range(500)]
    texts += [texts[0]] * 100 + [None, "", "...", random_text(rng, 20_000), "alone"]
    docs = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    query_rows = [*docs[:20], *docs[600:605], (700, "unheard")]
    corpus_df = make_documents(spark, *reversed(list(zip(*docs)))).withColumn(
        "score", lit("own")
    )
    query_df = make_documents(
        spark, *reversed(list(zip(*query_rows, query_rows[3], (None, texts[0]))))
    )
    assert collect_sorted(top_k(corpus_df, as_queries(query_df), how)) == list(
        brute_force_search(docs, query_rows, how.k)
    )


def test_query_matches_brute_force(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    expected = brute_force_search(
        docs, sorted(row for row in docs if row[0] % 20 == 0), 10
    )
    assert collect_sorted(queries.bm25_search(spark, corpus_dir)) == list(expected)


def test_block_max_pruning_skips_most_documents():
    index = ShardIndex(
        np.arange(1600), np.ones(1600, int), np.zeros(1600), np.arange(1600.0)[::-1]
    )
    query = {
        "query_id": 1,
        "floor": 0.0,
        "terms": [0],
        "weights": [2.0],
        "common": [True],
    }
    hits = index.search(pa.RecordBatch.from_pylist([query]), k=2)
    assert hits["doc_id"].to_pylist() == [0, 1] and index.n_blocks_scored == 1


def test_empty_tables(spark):
    docs = make_documents(spark, ["a b"])
    empty_df = make_documents(spark, [])
    assert (
        top_k(empty_df, as_queries(docs)).count()
        == top_k(docs, as_queries(empty_df)).count()
        == 0
    )


def test_searches_longest_documents_first_and_shards_by_language(spark, monkeypatch):
    # Two synthetic languages with disjoint vocabularies, each with its own most frequent word.
    rng = random.Random(3)
    languages = [("x ", "abcd"), ("y ", "efgh")]
    sizes = [rng.randint(5, 60) for _ in range(400)]
    texts = [
        word * n + random_text(rng, n, letters)
        for n in sizes
        for word, letters in languages
    ]
    passes, original_hits = [], search._hits

    def spy_hits(docs, *args):
        passes.append(docs.withColumn("shard", spark_partition_id()).collect())
        return original_hits(docs, *args)

    monkeypatch.setattr(search, "_hits", spy_hits)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    query_df = as_queries(make_documents(spark, texts[:20]))
    result = top_k(
        make_documents(spark, texts), query_df, RankingConfig(3, shard_postings=3000)
    )
    docs = list(enumerate(texts))
    assert collect_sorted(result) == list(brute_force_search(docs, docs[:20], 3))

    first_pass, second_pass = passes
    assert sorted(row.doc_id for row in first_pass + second_pass) == list(
        range(len(texts))
    )
    assert min(len(row.text) for row in first_pass) >= max(
        len(row.text) for row in second_pass
    )
    shard_sizes = Counter(row.shard for row in second_pass)
    assert (
        len({(row.shard, row.text[0]) for row in second_pass}) <= len(shard_sizes) + 1
    )
    assert len(shard_sizes) >= 20 and max(shard_sizes.values()) < 2 * min(
        shard_sizes.values()
    )


def test_skips_shard_when_score_upper_bound_is_below_threshold(monkeypatch):
    index = ShardIndex(np.arange(100), np.ones(100, int), np.arange(100), np.ones(100))
    monkeypatch.setattr(
        index, "_partial_scores", lambda _: pytest.fail("postings were read")
    )
    query = {
        "query_id": 1,
        "floor": 3.1,
        "terms": [4, 5, 777],
        "weights": [1.0, 2.0, 9.0],
    }
    assert len(index.search(pa.RecordBatch.from_pylist([query]), k=2)) == 0


@pytest.mark.parametrize("spread", [1, 1e-9, 0])
def test_index_ranks_distinct_nearly_tied_and_tied_scores(spread):
    rng = np.random.default_rng(5)
    has_term = rng.random((2000, 300)) < 3 / np.arange(1, 301) ** 1.5
    impacts = has_term * (1 + spread * rng.random(has_term.shape))
    weights = (rng.random((300, 300)) < 1 / np.arange(1, 301) ** 1.5) * rng.integers(
        1, 4, 300
    )
    ids = rng.permutation(len(has_term))
    index = ShardIndex(
        ids, has_term.sum(axis=1), has_term.nonzero()[1], impacts[has_term]
    )
    query_rows = [
        {
            "query_id": n,
            "floor": 0.0,
            "terms": row.nonzero()[0],
            "weights": 1.0 * row[row > 0],
        }
        for n, row in enumerate(weights)
    ]
    hits = index.search(pa.RecordBatch.from_pylist(query_rows), k=4)
    expected = [ids[np.lexsort((ids, -scores))[:4]] for scores in weights @ impacts.T]
    assert hits["doc_id"].to_pylist() == np.concatenate(expected).tolist()


def test_documents_without_words_are_never_returned(spark):
    blank_df = make_documents(spark, [None, "", "..."])
    query_df = as_queries(make_documents(spark, ["a b"]))
    assert top_k(blank_df, query_df).count() == 0
