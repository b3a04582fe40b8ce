"""Exact substring deduplication with suffix arrays, keeping the first occurrence of each passage.

Building one suffix array for the whole corpus would take an iteration per byte of the longest
document. Instead, the corpus is split into short overlapping *fragments*, and potential matches
are co-located:

1. Each window is keyed by its minimizer, the lowest hash among its substrings of ``anchor_bytes``,
   so equal windows have equal keys. A fragment is a run of windows sharing that anchor substring.
2. Keys are counted globally. Fragments whose key occurs once cannot match and are not shuffled.
3. The remaining fragments are deduplicated within each shard and shuffled by key. Fragments with a
   hot key are split into individual windows, keyed by a hash of their full content.
4. The Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array are built for each
   collection of fragments (see :mod:`.bwt`). Adjacent suffixes that share a full window are
   duplicates, except for the earliest occurrence.
5. The duplicate ranges are shuffled back to their source shards and removed from the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, greatest, lag, lit, struct, when
from pyspark.sql.types import StructType

from coldframe.functions.columns import column
from coldframe.llm import census
from coldframe.llm.arrays import (
    GOLDEN_GAMMA,
    batches_by_weight,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    to_list_array,
)
from coldframe.llm.bwt import SuffixIndex, build_indexes
from coldframe.llm.texts import uint64_windows, flatten, to_binary_array
from coldframe.session import get_checkpoint_dir

REPEATS_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"

# Start and end are byte offsets into a shard's concatenated texts. A row with null text marks a
# range that is already known to be a duplicate.
_FRAGMENTS_SCHEMA = (
    "key long, doc_id long, shard long, start long, end long, text binary"
)
_RANGES_SCHEMA = "shard long, start long, end long"
_LOCATION_COLUMNS = ("doc_id", "shard", "start")

_WINDOW_BATCH_SIZE = 1 << 15
_FRAGMENT_BATCH_SIZE = 1 << 12
# Each collection fits in the CPU cache. Collections indexed in lockstep share iterations and files.
_COLLECTION_BYTES = 1 << 17
_LOCKSTEP_BYTES = 1 << 24


@dataclass(frozen=True)
class DedupConfig:
    """Settings for substring deduplication.

    ``min_bytes`` is the minimum duplicate length; the other settings only affect performance.
    Keys with more than ``hot_fragments`` fragments are split. A BWT generation larger than
    ``memory_bytes`` spills to a file in shared storage.
    """

    min_bytes: int = 100
    anchor_bytes: int = 32
    shard_bytes: int = 4 << 20
    hot_fragments: int = 8192
    memory_bytes: int = 4 << 20


def find_repeats(docs: DataFrame, how: DedupConfig = DedupConfig()) -> DataFrame:
    """Add or replace the ``repeats`` struct column with the result of deduplicating ``text``.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs earlier, either in
    a document with a smaller ``doc_id`` or in the same document. Matches never span documents.
    The fields are ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as byte ranges, and
    the ``kept`` bytes, which may contain partial UTF-8 characters.

    All rows are preserved. Null text is treated as empty. Rows with a null id are ordered last.
    Rows with equal ids are ordered arbitrarily, so of two identical rows, one is the duplicate.
    """
    docs = docs.drop("repeats")
    return _with_repeats(docs, how).select(
        *_restore_columns(docs, col("text")), "repeats"
    )


def remove_repeats(docs: DataFrame, how: DedupConfig = DedupConfig()) -> DataFrame:
    """Remove the duplicate passages identified by :func:`find_repeats` from ``text``.

    Partially covered characters are removed entirely. Documents that lose all their text are
    dropped. Texts that were already null or empty are unchanged, as are all other columns.
    """
    deduped_text = col("repeats.kept").cast("string")
    text = when(col("repeats.n_bytes") > 0, deduped_text).otherwise(col("text"))
    should_keep = col("repeats.n_removed") < greatest("repeats.n_bytes", lit(1))
    retained_docs = _with_repeats(docs, how, whole_characters=True).where(should_keep)
    return retained_docs.select(_restore_columns(docs, text))


def _restore_columns(docs: DataFrame, text: Column) -> list[Column]:
    other_columns = col("others")
    return [
        (text if name == "text" else other_columns[name]).alias(name)
        for name in docs.columns
    ]


def _with_repeats(
    docs: DataFrame, how: DedupConfig, whole_characters: bool = False
) -> DataFrame:
    """Return ``text``, ``repeats`` and an ``others`` struct holding the remaining columns."""
    other_columns = struct(*(column(name) for name in docs.columns if name != "text"))
    packed_docs = docs.select(
        col("doc_id").cast("long"), "text", other_columns.alias("others")
    )
    shards, n_shards = census.group_into_shards(packed_docs, how.shard_bytes)

    def count_keys(shard: pa.Table) -> pa.Table:
        return census.count_shard_keys(
            shard, n_shards, _split_into_fragments(*flatten(shard["text"]), how)[0]
        )

    repeated_keys = census.find_repeated_keys(
        shards.applyInArrow(count_keys, census.KEY_COUNTS_SCHEMA)
    )
    fragments = shards.cogroup(repeated_keys).applyInArrow(
        lambda shard, key_counts: _find_candidate_fragments(shard, key_counts, how),
        _FRAGMENTS_SCHEMA,
    )
    previous_text = lag("text").over(
        Window.partitionBy("key").orderBy("text", *_LOCATION_COLUMNS)
    )
    is_duplicate = previous_text.eqNullSafe(col("text"))
    marked_fragments = fragments.withColumn("text", when(~is_duplicate, col("text")))
    find_ranges = partial(
        _find_repeated_ranges, how=how, folder=get_checkpoint_dir(docs.sparkSession)
    )
    duplicate_ranges = marked_fragments.mapInArrow(find_ranges, _RANGES_SCHEMA).groupBy(
        "shard"
    )

    schema = StructType(packed_docs.schema.fields[1:]).add(
        "repeats", StructType.fromDDL(REPEATS_SCHEMA)
    )
    return shards.cogroup(duplicate_ranges).applyInArrow(
        lambda shard, ranges: _remove_ranges(shard, ranges, whole_characters), schema
    )


def _sort_shard(shard: pa.Table) -> pa.Table:
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` bytes by repeatedly doubling the hashed width."""
    width = min(length, 8)
    hashes = mix64(
        uint64_windows(data)[: max(len(data) - width + 1, 0)] << (64 - 8 * width)
    )
    while width < length:
        step = min(width, length - width)
        hashes = hashes[:-step] * (GOLDEN_GAMMA + 2 * width) + hashes[step:]
        width += step
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _split_into_fragments(
    offsets: np.ndarray, data: np.ndarray, how: DedupConfig
) -> tuple[np.ndarray, ...]:
    """Return keys, starts and ends of fragments covering each window of each text exactly once.

    The anchor has a different offset in each window of a fragment, so those windows are distinct.
    """
    width = how.min_bytes
    anchor_width = min(how.anchor_bytes, how.min_bytes)
    n_windows = max(len(data) - width + 1, 0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        np.maximum(offsets[1:] - width + 1, offsets[:-1])
    ] = True
    keys = [np.zeros(0, np.uint64)]
    for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        end = min(start + _WINDOW_BATCH_SIZE, n_windows)
        hashes = _hash_windows(data[start : end + width], anchor_width)
        minimizers = _sliding_minimum(hashes, width - anchor_width + 1)
        anchor_at_start = hashes[: len(minimizers) - 1] == minimizers[:-1]
        is_boundary[start + 1 : start + len(minimizers)] |= anchor_at_start | (
            minimizers[1:] != minimizers[:-1]
        )
        keys.append(minimizers[np.flatnonzero(is_boundary[start:end])])
    starts = np.flatnonzero(is_boundary[:n_windows])
    ends = np.append(starts, n_windows)[1:] + width - 1
    in_one_text = ends <= offsets[np.searchsorted(offsets, starts, "right")]
    return (
        mix64(np.concatenate(keys))[in_one_text],
        starts[in_one_text],
        ends[in_one_text],
    )


def _find_candidate_fragments(
    shard: pa.Table, key_counts: pa.Table, how: DedupConfig
) -> pa.Table:
    """Return a shard's fragments with repeated keys, marking later local copies as duplicates."""
    shard = _sort_shard(shard.select(["doc_id", "text", "shard"]))
    offsets, data = flatten(shard["text"])
    doc_ids = shard["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    def extract_texts(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return to_binary_array(
            lengths_to_offsets(ends - starts),
            data[concat_ranges(starts, ends - starts)],
        )

    def build_table(
        keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: pa.Array
    ) -> pa.Table:
        columns = {
            "key": keys.view(np.int64),
            "doc_id": doc_ids[np.searchsorted(offsets, starts, "right") - 1],
            "shard": pa.repeat(shard["shard"][0], len(keys)),
        }
        return pa.table(columns | {"start": starts, "end": ends, "text": texts})

    keys, starts, ends = _split_into_fragments(offsets, data, how)
    (totals,) = census.Totals.of(key_counts)[keys]
    sorted_indices = np.flatnonzero(totals)[keys[totals > 0].argsort(kind="stable")]
    is_duplicate = np.zeros(len(keys), bool)
    is_hot = totals > how.hot_fragments
    tables = []
    for indices in _iter_batches(sorted_indices):
        texts = extract_texts(starts[indices], ends[indices])
        is_duplicate[indices] = pd.Index(
            texts.dictionary_encode().indices.to_numpy()
        ).duplicated()
        keep_intact = ~(is_duplicate[indices] | is_hot[indices])
        tables.append(
            build_table(keys[indices], starts[indices], ends[indices], texts).filter(
                keep_intact
            )
        )

    should_split = is_hot & ~is_duplicate
    for window_starts in _iter_batches(
        concat_ranges(
            starts[should_split], (ends - starts)[should_split] - how.min_bytes + 1
        )
    ):
        texts = extract_texts(window_starts, window_starts + how.min_bytes)
        window_keys = np.fromiter(
            map(xxhash.xxh3_64_intdigest, texts.to_pylist()), np.uint64
        )
        tables.append(
            build_table(
                window_keys, window_starts, window_starts + how.min_bytes, texts
            )
        )

    starts, ends = _merge_ranges(starts[is_duplicate], ends[is_duplicate])
    shuffle_keys = mix64(starts.view(np.uint64) + (shard["shard"][0].as_py() << 32))
    return pa.concat_tables(
        [
            *tables,
            build_table(shuffle_keys, starts, ends, pa.nulls(len(ends), pa.binary())),
        ]
    )


def _iter_batches(values: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(values), _FRAGMENT_BATCH_SIZE):
        yield values[start : start + _FRAGMENT_BATCH_SIZE]


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges. Both ``starts`` and ``ends`` must be sorted."""
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def _find_repeated_ranges(
    batches: Iterator[pa.RecordBatch], how: DedupConfig, folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate ranges in a stream of fragments, which must be sorted by key."""
    buffer, n_bytes = [], 0
    for batch in batches:
        is_known_duplicate = batch["text"].is_null()
        yield batch.filter(is_known_duplicate).select(["shard", "start", "end"])
        buffer.append(batch.filter(pc.invert(is_known_duplicate)))
        n_bytes += buffer[-1].nbytes
        if n_bytes > _LOCKSTEP_BYTES:
            fragments = pa.concat_batches(buffer)
            last_key_start = run_bounds(fragments["key"].to_numpy())[-2]
            yield from _search_fragments(fragments[:last_key_start], how, folder)
            buffer, n_bytes = [fragments[last_key_start:]], 0
    if buffer:
        yield from _search_fragments(pa.concat_batches(buffer), how, folder)


def _search_fragments(
    fragments: pa.RecordBatch, how: DedupConfig, folder: str
) -> Iterator[pa.RecordBatch]:
    """Pack fragments that share a key into collections, index them and yield duplicate ranges."""
    bounds = run_bounds(fragments["key"].to_numpy())
    counts = np.diff(bounds)
    n_bytes = np.diff(flatten(fragments["text"])[0][bounds])
    candidate_groups = np.flatnonzero(counts > 1)
    sort_keys = [(name, "ascending") for name in _LOCATION_COLUMNS]
    collections = [
        fragments.take(
            concat_ranges(
                bounds[candidate_groups[batch]], counts[candidate_groups[batch]]
            )
        ).sort_by(sort_keys)
        for batch in batches_by_weight(n_bytes[candidate_groups], _COLLECTION_BYTES)
    ]
    flat_texts = [flatten(collection["text"]) for collection in collections]
    indexes = build_indexes(flat_texts, folder, how.memory_bytes)
    for index, collection, (offsets, _) in zip(indexes, collections, flat_texts):
        duplicate_starts = _find_duplicate_windows(index, how.min_bytes)
        starts, ends = _merge_ranges(duplicate_starts, duplicate_starts + how.min_bytes)
        fragment_indices = np.searchsorted(offsets, starts, "right") - 1
        shift = (
            collection["start"].to_numpy()[fragment_indices] - offsets[fragment_indices]
        )
        shard_ids = collection["shard"].take(fragment_indices)
        yield pa.record_batch(
            {"shard": shard_ids, "start": starts + shift, "end": ends + shift}
        )


def _find_duplicate_windows(index: SuffixIndex, width: int) -> np.ndarray:
    """Return sorted start positions of ``width``-byte windows, excluding first occurrences."""
    group_starts = np.flatnonzero(index.lcp < width)
    first_positions = np.minimum.reduceat(index.positions, group_starts)
    is_duplicate = index.positions != np.repeat(
        first_positions, np.diff(group_starts, append=len(index.lcp))
    )
    return np.sort(index.positions[is_duplicate])


def _remove_ranges(
    shard: pa.Table, ranges: pa.Table, whole_characters: bool
) -> pa.Table:
    shard = _sort_shard(shard)
    offsets, data = flatten(shard["text"])
    starts, ends = (np.sort(ranges[name].to_numpy()) for name in ("start", "end"))
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    # Merge adjacent ranges as well, unless they belong to different documents.
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    doc_indices = doc_indices[is_gap[:-1]]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    n_bytes = np.diff(offsets)
    n_removed = np.bincount(doc_indices, ends - starts, len(shard)).astype(np.int64)
    spans = pa.record_batch(
        {"start": starts - offsets[doc_indices], "end": ends - offsets[doc_indices]}
    )
    fields = {
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "spans": to_list_array(
            np.searchsorted(doc_indices, np.arange(len(offsets))),
            spans.to_struct_array(),
        ),
        "kept": to_binary_array(
            lengths_to_offsets(n_bytes - n_removed), data[keep_mask]
        ),
    }
    repeats = pa.record_batch(fields).to_struct_array()
    return shard.select(["text", "others"]).append_column("repeats", repeats)
