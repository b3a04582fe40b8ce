"""Exact top-k BM25 search for many queries at once.

Queries are weighted once using corpus-wide statistics and written to shared storage. Each task
indexes its document shard and streams all queries against that index, block by block (see
:mod:`.wand`). Shards are processed in waves of increasing size, longest documents first. The k-th
best score after each wave becomes the initial threshold for the next, so later shards prune more
and return fewer hits.

Both shards and query batches group similar texts. A batch therefore either shares few terms with a
shard and can skip it, or shares the same terms many times, which suits matrix multiplication.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    desc,
    inline,
    lit,
    log1p,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from coldframe.llm.arrays import (
    batches_by_weight,
    lengths_to_offsets,
    concat_ranges,
    count_values_per_segment,
    to_list_array,
)
from coldframe.llm.staging import staging, stored
from coldframe.llm.stores import resolve_filesystem
from coldframe.llm.texts import Words, map_texts, text_or_empty, text_slices
from coldframe.llm.wand import PACKED_BATCH_SCHEMA, QueryBatch, ShardIndex
from coldframe.session import changed_settings

_HITS_SCHEMA = "query_id long, doc_id long, score double"
_PROFILE_SCHEMA = "struct<kind long, n_terms long>"
_BATCH_POSTINGS = 400_000
_COMPARED_BYTES = 4 << 20
_WAVE_GROWTH = 8
# Per-text accumulator overhead, expressed in postings and in bytes of text.
_POSTINGS_PER_DOC, _BYTES_PER_DOC = 64, 640
# Sample sizes for choosing shard boundaries. Results are unaffected: every document is searched.
_SAMPLED_PER_SHARD, _MAX_SAMPLED = 200, 1_000_000
# Bit layout of the sort key that groups similar texts: most frequent word, byte length, id hash.
_WORD_BITS, _BYTES_BITS, _ID_BITS = 16, 31, 16
_LARGE_ROW_CONF = {
    # Each query batch is one large row, and by default a Parquet page holds at least 100 rows.
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


@dataclass(frozen=True)
class RankingConfig:
    """Top-``k`` settings: BM25 ``k1`` and ``b``, and the target shard size ``shard_postings``."""

    k: int = 10
    k1: float = 1.2
    b: float = 0.75
    shard_postings: int = 2_000_000


def top_k(
    docs: DataFrame, queries: DataFrame, how: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return each query's top hits as ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``queries`` must have ``query_id`` and ``text`` columns. Terms are lowercased words without
    punctuation, and repeated query terms count once per occurrence. The IDF is
    ``ln(1 + (N - n + 0.5) / (n + 0.5))``. Ties are broken by ascending ``doc_id``.

    A hit must contain at least one query term, so null or empty texts never match on either side.
    Rows with a null id are dropped from both inputs. Duplicate documents are separate hits, while
    distinct texts with the same query id are merged into one query.
    """
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("long"), "text")
    docs = docs.withColumns(
        {"text": text_or_empty("text"), "length": _length_sort_key("doc_id")}
    )
    docs = docs.where(col("doc_id").isNotNull())
    with staging("search") as stage:
        counts = stage(_count_document_frequencies(docs))
        n_docs, n_words, n_bytes, n_postings = counts.agg(
            *(
                zeroifnull(F.sum(name))
                for name in ("n_docs", "n_words", "n_bytes", "n_holders")
            )
        ).first()
        weighted_queries = stage(_weight_query_terms(queries, counts, n_docs))
        mean_words = n_words / n_docs if n_words else 1.0

        n_cores = spark.sparkContext.defaultParallelism
        index_size = n_postings + _POSTINGS_PER_DOC * max(n_docs, 1)
        n_shards = n_cores * math.ceil(index_size / (how.shard_postings * n_cores))
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
        rank = row_number().over(rank_window)
        top_hits, wave_queries = None, weighted_queries.withColumn("floor", lit(0.0))
        waves = _split_into_waves(docs, n_bytes + _BYTES_PER_DOC * n_docs, n_shards)
        while True:
            with changed_settings(spark, _LARGE_ROW_CONF):
                query_batches = stage(_batch_queries(wave_queries))
            hits = _hits(waves.pop(0), query_batches.inputFiles(), mean_words, how)
            hits = hits if top_hits is None else hits.union(top_hits.drop("rank"))
            top_hits = hits.select("query_id", rank.alias("rank"), "doc_id", "score")
            top_hits = top_hits.where(col("rank") <= how.k)
            if not waves:
                return stored(top_hits, "search-hits")
            top_hits = stage(top_hits)
            thresholds = top_hits.where(col("rank") == how.k).select(
                "query_id", "score"
            )
            wave_queries = weighted_queries.join(thresholds, "query_id", "left")
            wave_queries = wave_queries.withColumn("floor", zeroifnull("score")).drop(
                "score"
            )


def _length_sort_key(id_column: str) -> Column:
    """Build a text length sort key, salted by id so that duplicates can span several shards."""
    salt = pmod(F.hash(id_column), lit(1 << _ID_BITS))
    return shiftleft(zeroifnull(octet_length("text")).cast("long"), _ID_BITS) + salt


def _profile_texts(texts: pa.Array) -> pa.StructArray:
    """Compute ``n_terms`` and ``kind`` for each text.

    ``kind`` encodes the most frequent word, which groups texts in the same language. Adding
    :func:`_length_sort_key` to it gives the full sort key.
    """
    terms, counts, offsets, _ = _bag_of_words(texts)
    spans = pairwise(offsets.tolist())
    top_terms = np.int64(
        [terms[a + counts[a:b].argmax()] if a < b else 0 for a, b in spans]
    )
    term_keys = top_terms % (1 << _WORD_BITS) << _BYTES_BITS + _ID_BITS
    return pa.record_batch(
        {"kind": term_keys, "n_terms": np.diff(offsets)}
    ).to_struct_array()


def _compute_partition_bounds(
    keys: np.ndarray, weights: np.ndarray, n_parts: int
) -> np.ndarray:
    """Return the ascending start keys of equal-weight partitions, excluding the first partition."""
    if not len(keys):
        return np.zeros(n_parts - 1, np.int64)
    order = np.argsort(keys)
    cum_weights = lengths_to_offsets(weights[order])
    starts = np.searchsorted(
        cum_weights[:-1], cum_weights[-1] / n_parts * np.arange(1, n_parts), "right"
    )
    return keys[order[starts - 1]]


def _split_into_waves(docs: DataFrame, n_bytes: int, n_shards: int) -> list[DataFrame]:
    """Split documents, longest first, into waves of increasing size, one partition per shard."""
    step = n_bytes // min(_SAMPLED_PER_SHARD * n_shards, _MAX_SAMPLED) + 1
    doc_bytes = shiftright("length", _ID_BITS) + _BYTES_PER_DOC
    sample = docs.where(pmod(xxhash64("doc_id", "length"), lit(step)) < doc_bytes)
    sample = sample.withColumn(
        "profile", map_texts("text", _profile_texts, _PROFILE_SCHEMA)
    )
    postings = (col("profile.n_terms") + _POSTINGS_PER_DOC) * ceil(step / doc_bytes)
    sample = sample.groupBy("length", "profile.kind").agg(F.sum(postings))
    length_keys, term_keys, weights = (
        column.to_numpy() for column in sample.toArrow().columns
    )

    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    length_bounds = [
        1 << _BYTES_BITS + _ID_BITS,
        *_compute_partition_bounds(length_keys, weights, n_shards)[::-1].tolist(),
        0,
    ]
    waves, start_shard = [], 0
    while start_shard < n_shards:
        end_shard = min(max(n_cores, _WAVE_GROWTH * start_shard), n_shards)
        low = length_bounds[end_shard]
        high = length_bounds[start_shard] - 1
        in_wave = (low <= length_keys) & (length_keys <= high)
        bounds = _compute_partition_bounds(
            (term_keys + length_keys)[in_wave],
            weights[in_wave],
            end_shard - start_shard,
        )
        waves.append(
            _partition_by_bounds(docs.where(col("length").between(low, high)), bounds)
        )
        start_shard = end_shard
    return waves


def _partition_by_bounds(docs: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Range-partition documents by sort key at ``bounds`` and sort each partition descending."""

    def assign_shards(texts: pa.Array, length_keys: pa.Array) -> pa.Array:
        term_keys = [
            _profile_texts(chunk).field("kind") for chunk in text_slices(texts)
        ]
        sort_keys = (
            pa.chunked_array(term_keys, pa.int64()).to_numpy() + length_keys.to_numpy()
        )
        shard_ids = np.searchsorted(bounds, sort_keys, "right").astype(np.int32)
        return pa.record_batch(
            {"place": sort_keys, "shard": shard_ids}
        ).to_struct_array()

    assignment = arrow_udf(assign_shards, "struct<place long, shard int>")(
        "text", "length"
    )
    shards = docs.withColumn("at", assignment).repartitionById(
        len(bounds) + 1, "at.shard"
    )
    return shards.sortWithinPartitions(desc("at.place")).select("doc_id", "text")


def _batch_queries(queries: DataFrame) -> DataFrame:
    """Pack similar queries into batches, one row per batch."""

    def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["terms"].value_lengths().to_numpy() + _POSTINGS_PER_DOC
            for rows in batches_by_weight(sizes, _BATCH_POSTINGS):
                yield QueryBatch.of(batch[rows]).packed()

    return queries.orderBy("place").mapInArrow(pack_queries, PACKED_BATCH_SCHEMA)


def _bag_of_words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each text's distinct term hashes, term frequencies, offsets and word count."""
    words = Words.of_prose(texts)
    return *count_values_per_segment(
        words.hashes().view(np.int64), words.offsets
    ), np.diff(words.offsets)


def _iter_term_batches(
    batches: Iterator[pa.RecordBatch], target_postings: int
) -> Iterator[list[np.ndarray]]:
    """Yield tokenized documents in batches of about ``target_postings`` postings.

    Each batch holds document ids, byte counts, word counts, distinct term counts, terms and term
    frequencies.
    """
    buffer, n_postings = [], 0
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for texts in text_slices(batch["text"]):
            terms, counts, offsets, n_words = _bag_of_words(texts)
            slice_ids, ids = np.split(ids, [len(texts)])
            doc_stats = pc.binary_length(texts).to_numpy(), n_words, np.diff(offsets)
            buffer.append(
                (slice_ids.copy(), *doc_stats, terms, counts.astype(np.int32))
            )
            n_postings += len(terms) + _POSTINGS_PER_DOC * len(texts)
            if n_postings >= target_postings:
                merged, buffer, n_postings = (
                    [np.concatenate(arrays) for arrays in zip(*buffer)],
                    [],
                    0,
                )
                yield merged
    if buffer:
        merged, buffer = [np.concatenate(arrays) for arrays in zip(*buffer)], []
        yield merged


def _count_document_frequencies(docs: DataFrame) -> DataFrame:
    """Compute the document frequency (``n_holders``) of each ``term``.

    The row with a null term holds the corpus-wide document, word and byte counts.
    """
    names = ["term", "n_holders", "n_docs", "n_words", "n_bytes"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, n_bytes, n_words, _, terms, _ in _iter_term_batches(
            batches, 2 * RankingConfig.shard_postings
        ):
            terms, doc_freqs = np.unique(terms, return_counts=True)
            nulls = pa.nulls(len(terms), pa.int64())
            yield pa.record_batch([terms, doc_freqs, nulls, nulls, nulls], names)
            totals = None, None, len(ids), n_words.sum(), n_bytes.sum()
            yield pa.record_batch(
                [pa.array([value], pa.int64()) for value in totals], names
            )

    partial_counts = docs.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in names)
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )


def _weight_query_terms(
    queries: DataFrame, counts: DataFrame, n_docs: int
) -> DataFrame:
    """Return each query's sort key (``place``), ``terms`` and TF-IDF ``weights``."""

    def count_terms(texts: pa.Array) -> pa.Array:
        terms, term_freqs, offsets, _ = _bag_of_words(texts)
        term_lists = to_list_array(
            offsets, pa.record_batch({"term": terms, "n": term_freqs}).to_struct_array()
        )
        term_keys = _profile_texts(texts).field("kind")
        return pa.record_batch(
            {"kind": term_keys, "terms": term_lists}
        ).to_struct_array()

    queries = queries.select(col("query_id").cast("long"), "text").dropna().distinct()
    bag_of_words = map_texts(
        "text", count_terms, "struct<kind long, terms array<struct<term long, n long>>>"
    )
    sort_key = col("bag.kind") + _length_sort_key("query_id")
    queries = queries.withColumn("bag", bag_of_words).select(
        "query_id", sort_key.alias("place"), "bag.terms"
    )
    terms = queries.select("query_id", "place", inline("terms")).join(counts, "term")
    doc_freq = col("n_holders")
    weight = col("n") * log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    entry = struct(col("term").alias("terms"), weight.alias("weights"))
    weighted_queries = terms.groupBy("query_id").agg(
        F.max("place").alias("place"), sort_array(collect_list(entry)).alias("entries")
    )
    return weighted_queries.select(
        "query_id", "place", "entries.terms", "entries.weights"
    )


def _limit_duplicates(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Keep the ``k`` smallest ids among nearby duplicate texts; the rest cannot reach the top k."""
    for batch in batches:
        n_bytes = pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_DOC
        for docs in (
            batch[rows] for rows in batches_by_weight(n_bytes, _COMPARED_BYTES)
        ):
            text_codes = docs["text"].dictionary_encode().indices.to_numpy()
            order = np.lexsort((docs["doc_id"].to_numpy(), text_codes))
            yield docs.take(
                np.sort(order[concat_ranges(0, np.bincount(text_codes)) < k])
            )


def _hits(
    docs: DataFrame, query_files: list[str], mean_words: float, how: RankingConfig
) -> DataFrame:
    def compute_impacts(
        n_words: np.ndarray, n_terms: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        length_norm = np.repeat(
            how.k1 * (1 - how.b + how.b * n_words / mean_words), n_terms
        )
        return counts * (how.k1 + 1) / (counts + length_norm)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_batches = _iter_term_batches(
            _limit_duplicates(batches, how.k), how.shard_postings * 5 // 4
        )
        for ids, _, n_words, n_terms, terms, counts in term_batches:
            index = ShardIndex(
                ids, n_terms, terms, compute_impacts(n_words, n_terms, counts)
            )
            for filesystem, path in (
                resolve_filesystem(unquote(uri)) for uri in query_files
            ):
                with pq.ParquetFile(
                    path, filesystem=filesystem, buffer_size=1 << 20
                ) as file:
                    for row in file.iter_batches(1, use_threads=False):
                        yield index.search(QueryBatch.unpacked(row), how.k)
            del index

    return docs.mapInArrow(search_partition, _HITS_SCHEMA)
