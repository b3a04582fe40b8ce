"""Find training documents that contain an exact or fuzzy match of a benchmark item.

An item's rare word n-grams are its *seeds*. Wherever a document contains a seed, the surrounding
passage is aligned with the item using Smith-Waterman, which tolerates word substitutions,
insertions and deletions.

An n-gram is rare if the corpus frequencies of its words make it unlikely to occur by chance. The
n-gram's own frequency is not used, because the more often an item had leaked, the fewer seeds it
would have.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    named_struct,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from coldframe.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_bounds,
    to_list_array,
)
from coldframe.llm.staging import stored
from coldframe.llm.texts import (
    Words,
    map_texts,
    ngram_hashes,
    text_or_empty,
    text_slices,
)

MATCH, MISMATCH, GAP = 2, -1, -1

_MATCH_SCHEMA = (
    "item_id long, score long, similarity double, first_word long, last_word long"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and matching.

    Seeds are n-grams of ``seed_words`` words with a probability of at most ``max_seed_chance``; the
    rarer half of an item's n-grams is always included. An alignment is a match if it reaches
    ``min_similarity`` of the item's maximum score. However, the score of ``sure_words`` exact word
    matches is always sufficient, and that of ``min_words`` (or the whole item, if shorter) is
    required.

    The benchmark is broadcast in blocks of about ``block_bytes``. Each block requires its own
    corpus scans; the block size does not affect results.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-8
    min_similarity: float = 0.4
    min_words: int = 7
    sure_words: int = 13
    block_bytes: int = 4 << 20

    def needed_score(self, n_words: int) -> float:
        """Return the minimum score required to match an item of ``n_words`` words."""
        required_words = min(
            max(self.min_similarity * n_words, self.min_words), self.sure_words, n_words
        )
        return MATCH * required_words


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and exclusive end positions in item and passage."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        # Horizontal gaps reduce to a running maximum once the gap penalties are subtracted.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), item_end, passage_end)
    return best


@dataclass(frozen=True)
class _SeedIndex:
    """Word hashes for a block of items, with an inverted index from seed to item and position."""

    item_ids: pa.Array
    offsets: np.ndarray
    words: np.ndarray
    seeds: pd.Index
    bounds: np.ndarray
    items: np.ndarray
    places: np.ndarray

    @classmethod
    def build(cls, block: pa.Table, docs: DataFrame, how: MatchConfig) -> "_SeedIndex":
        tokenized = Words.of_prose(block["text"].combine_chunks())
        words = tokenized.hashes()
        codes, vocabulary = pd.factorize(words)
        frequencies = _compute_word_frequencies(docs, pd.Index(vocabulary))[codes]

        offsets, ngrams = ngram_hashes(words, tokenized.offsets, how.seed_words)
        counts = np.diff(offsets)
        items = lengths_to_segment_ids(counts)
        positions = concat_ranges(0, counts)
        ngram_starts = tokenized.offsets[items] + positions
        probs = pd.Series(
            math.prod(frequencies[ngram_starts + n] for n in range(how.seed_words))
        )
        # Exclude n-grams with a word absent from the corpus: they rank rarest but can never match.
        probs = probs.where(probs > 0)
        threshold = (
            probs.groupby(items).transform("median").clip(lower=how.max_seed_chance)
        )
        seed_idx = np.flatnonzero(probs <= threshold)
        seed_idx = seed_idx[ngrams[seed_idx].argsort()]
        bounds = run_bounds(ngrams[seed_idx])
        seeds = pd.Index(ngrams[seed_idx[bounds[:-1]]])
        item_ids = block["item_id"].combine_chunks()
        return cls(
            item_ids,
            tokenized.offsets,
            words,
            seeds,
            bounds,
            items[seed_idx],
            positions[seed_idx],
        )

    def passages(
        self, words: np.ndarray, offsets: np.ndarray, ngram_size: int
    ) -> list[list[int]]:
        """Return the text index, item index and word range of each candidate passage."""
        ngram_offsets, ngrams = ngram_hashes(words, offsets, ngram_size)
        seed_idx = self.seeds.get_indexer(ngrams)
        hits = np.flatnonzero(seed_idx >= 0)
        starts = self.bounds[seed_idx[hits]]
        counts = self.bounds[seed_idx[hits] + 1] - starts
        hits = np.repeat(hits, counts)
        postings = concat_ranges(starts, counts)
        rows = np.searchsorted(ngram_offsets, hits, "right") - 1
        items = self.items[postings]
        item_length = self.offsets[items + 1] - self.offsets[items]
        # Bucket implied item starts by item length, so seeds in one bucket share a passage.
        bucket_start = (
            (hits - ngram_offsets[rows] - self.places[postings])
            // item_length
            * item_length
        )
        window_start = np.maximum(bucket_start - item_length, 0)
        window_end = bucket_start + 3 * item_length
        return np.unique(
            np.column_stack([rows, items, window_start, window_end]), axis=0
        ).tolist()

    def copies(self, texts: pa.Array, how: MatchConfig) -> pa.Array:
        """Return each text's best alignment per matching item, preferring the earliest on ties."""
        tokenized = Words.of_prose(texts)
        words, best_matches = tokenized.hashes(), {}
        for row, item, start, end in self.passages(
            words, tokenized.offsets, how.seed_words
        ):
            item_words = self.words[self.offsets[item] : self.offsets[item + 1]]
            passage = words[tokenized.offsets[row] : tokenized.offsets[row + 1]][
                start:end
            ]
            score, item_end, passage_end = smith_waterman(item_words, passage)
            if (
                score >= how.needed_score(len(item_words))
                and score > best_matches.get((row, item), [0])[0]
            ):
                length = smith_waterman(
                    item_words[:item_end][::-1], passage[:passage_end][::-1]
                )[2]
                best_matches[row, item] = (
                    score,
                    start + passage_end - length,
                    start + passage_end - 1,
                )
        matches = np.array(
            [key + match for key, match in best_matches.items()], np.int64
        ).reshape(-1, 5)
        rows, items, scores, first_words, last_words = matches.T
        fields = {
            "item_id": self.item_ids.take(items),
            "score": scores,
            "similarity": scores
            / (MATCH * (self.offsets[items + 1] - self.offsets[items])),
            "first_word": first_words,
            "last_word": last_words,
        }
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return to_list_array(offsets, pa.record_batch(fields).to_struct_array())


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, how: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    Columns: ``doc_id``, ``text_hash`` (distinguishes rows with the same id), ``item_id``, the
    alignment ``score``, ``similarity`` (fraction of the maximum score), and the match's zero-based
    ``first_word`` and ``last_word``. Case and punctuation are ignored. Null texts are treated as
    empty, items shorter than a seed never match, null ids are treated as regular ids, and duplicate
    rows in either table count once.
    """
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty("text").alias("text")
    )
    n_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / how.block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    blocks = (items.where(block_id == i).distinct().toArrow() for i in range(n_blocks))
    return reduce(
        DataFrame.union, (_find_block_matches(docs, block, how) for block in blocks)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, how: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each row of ``docs``.

    The best match has the highest ``similarity``, with ties broken by lowest ``item_id``. Clean
    documents have similarity 0 and a null item id and word range. See :func:`find_benchmark_matches`.
    """
    distance = (-col("similarity")).alias("distance")
    best_match = F.min(struct(distance, "item_id", "first_word", "last_word")).alias(
        "closest"
    )
    matches_df = find_benchmark_matches(docs, benchmark, how).groupBy(
        _row_key("text_hash")
    )
    matches_df = matches_df.agg(count("*").alias("n"), best_match)
    return (
        docs.select(_row_key(xxhash64("text")))
        .join(matches_df, "row", "left")
        .select(
            "row.doc_id",
            col("n").isNotNull().alias("contaminated"),
            coalesce("n", lit(0)).alias("n_items"),
            coalesce(-col("closest.distance"), lit(0.0)).alias("similarity"),
            *(f"closest.{name}" for name in ("item_id", "first_word", "last_word")),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, how: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that match a benchmark item. See :func:`find_benchmark_matches`."""
    matches_df = (
        find_benchmark_matches(docs, benchmark, how)
        .select("doc_id", "text_hash")
        .alias("leak")
    )
    same_id = col("doc.doc_id").eqNullSafe(col("leak.doc_id"))
    same_text = xxhash64("doc.text") == col("leak.text_hash")
    return docs.alias("doc").join(matches_df, same_id & same_text, "left_anti")


def _row_key(text_hash: Column | str) -> Column:
    return named_struct(lit("doc_id"), "doc_id", lit("text_hash"), text_hash).alias(
        "row"
    )


def _find_block_matches(
    docs: DataFrame, block: pa.Table, how: MatchConfig
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        vars(_SeedIndex.build(block, docs, how))
    )
    return_type = f"array<struct<{_MATCH_SCHEMA}>>"
    matches = map_texts(
        "text",
        lambda texts: _SeedIndex(**broadcast_index.value).copies(texts, how),
        return_type,
    )
    exploded_df = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), inline(matches)
    )
    matches_df = stored(exploded_df.distinct(), "benchmark-copies")
    broadcast_index.destroy()
    return matches_df


def _compute_word_frequencies(docs: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    """Return the relative corpus frequency of each hashed word in ``vocabulary``."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_vocab.value) + 1, np.int64)
        for batch in batches:
            for texts in text_slices(batch["text"]):
                # Out-of-vocabulary words get index -1, so they are counted in the last slot.
                np.add.at(
                    counts,
                    broadcast_vocab.value.get_indexer(Words.of_prose(texts).hashes()),
                    1,
                )
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"word": nonzero_idx, "n": counts[nonzero_idx]})

    texts_df = docs.select(text_or_empty("text").alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_words, "word long, n long")
    totals = partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    broadcast_vocab.destroy()
    counts = np.zeros(len(vocabulary) + 1)
    counts[totals["word"].to_numpy()] = totals["n"].to_numpy()
    return counts[:-1] / max(counts.sum(), 1)
