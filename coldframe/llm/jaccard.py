"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering.

1. Count segment keys across the corpus (see :mod:`.pigeonhole`). Most documents have enough unique
   segments to rule out any match and are pruned; the rest are *candidates*.
2. For each distinct candidate text, index its segments and their one-deletion neighbours, then
   probe the posting lists that produce the fewest candidate pairs.
3. Verify candidate pairs on the unhashed shingles, in tiles of bounded size. Candidate pairs are
   never materialized as rows.

When clustering, each text is first verified against a single pivot. This resolves large groups of
near-duplicates in linear time, leaving only the cross-cluster candidates to verify.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from coldframe.llm import census
from coldframe.llm.arrays import lengths_to_segment_ids
from coldframe.llm.components import connected_components
from coldframe.llm.grouping import with_group_aggregates
from coldframe.llm.pigeonhole import Segments, SimilarityConfig
from coldframe.llm.staging import Stage, staging, stored
from coldframe.llm.texts import text_slices

SHARD_BYTES = 4 << 20
# Candidate shards are smaller because deletion neighbourhoods produce several times as many keys.
SUSPECT_SHARD_BYTES = 2 << 20
# Target size of one side of a tile. Each text counts as at least TILE_BYTES // TILE_TEXTS bytes,
# which bounds the matrix sizes.
TILE_BYTES = 1 << 19
TILE_TEXTS = 1024

_MATRIX_COLUMNS = 2048


def similar_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the document's connected component, including its own.
    Null text is treated as empty. Rows with the same id form a single node with all of their
    edges. A row with a null id matches nothing and gets a null component.
    """
    with staging("jaccard") as stage:
        prefiltered = stage(_prefilter_candidates(docs, similarity))
        texts = stage(_deduplicate_texts(prefiltered))
        postings = _build_probed_postings(texts, similarity, stage)
        clusters = stage(_build_star_clusters(postings, texts, similarity))
        cross_edges = _find_verified_edges(
            _find_cross_cluster_candidates(postings, clusters, stage),
            texts,
            similarity,
            spanning=True,
        )
        edges = cross_edges.select("a", "b").union(clusters.select("doc_id", "label"))
        components = connected_components(
            stage(edges.union(_copies(prefiltered))), stage
        )
        joined = prefiltered.join(components, col("doc_id") == col("node"), "left")
        component_id = coalesce("component", "doc_id").alias("component_id")
        return stored(
            joined.select("doc_id", "n_shingles", component_id), "similar-groups"
        )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping of exact duplicates.

    Pairs have ids ``a < b``, each the smallest id for its text, and their ``similarity``. The
    mapping has each duplicate's ``doc_id`` and its ``original``. Nulls and repeated ids are handled
    as in :func:`similar_groups`. Prefer that function when clusters are enough, since n
    near-duplicates produce up to n * (n - 1) / 2 pairs.
    """
    with staging("jaccard") as stage:
        prefiltered = stage(_prefilter_candidates(docs, similarity))
        texts = stage(_deduplicate_texts(prefiltered))
        postings = _build_probed_postings(texts, similarity, stage)
        singletons = _select_pivots(postings).withColumn("label", col("doc_id"))
        edges = _find_verified_edges(
            _find_cross_cluster_candidates(postings, stage(singletons), stage),
            texts,
            similarity,
            spanning=False,
        )
        edges = edges.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
        return stored(edges, "similar-pairs"), stored(
            _copies(prefiltered).distinct(), "copies"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`similar_groups` cluster, unchanged.

    Documents with no words or a null id are never treated as near-duplicates. Rows with the same
    id and text are deduplicated.
    """
    groups = similar_groups(docs, similarity)
    duplicate_ids = groups.where(col("component_id") < col("doc_id")).select("doc_id")
    if not groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
    join_condition = col("doc.doc_id") == col("later.doc_id")
    return docs.alias("doc").join(duplicate_ids.alias("later"), join_condition, "anti")


def _prefilter_candidates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` for all rows, with ``text`` null for non-candidates."""
    rows = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    shards, n_shards = census.group_into_shards(rows, SHARD_BYTES)

    def count_keys(shard: pa.Table) -> pa.Table:
        keys = [batch.keys() for batch in _iter_segments(shard, similarity)]
        return census.count_shard_keys(shard, n_shards, np.concatenate(keys))

    def mask_non_candidates(shard: pa.Table, key_counts: pa.Table) -> pa.Table:
        totals = census.Totals.of(key_counts)
        results = (
            (batch.sizes, batch.may_link(totals))
            for batch in _iter_segments(shard, similarity)
        )
        sizes, is_candidate = map(np.concatenate, zip(*results))
        text = pc.if_else(
            pc.and_(shard["doc_id"].is_valid(), is_candidate), shard["text"], None
        )
        return pa.table({"doc_id": shard["doc_id"], "n_shingles": sizes, "text": text})

    repeated_keys = census.find_repeated_keys(
        shards.applyInArrow(count_keys, census.KEY_COUNTS_SCHEMA)
    )
    schema = "doc_id long, n_shingles long, text binary"
    return shards.cogroup(repeated_keys).applyInArrow(mask_non_candidates, schema)


def _iter_segments(shard: pa.Table, similarity: SimilarityConfig) -> Iterator[Segments]:
    return (Segments.of(texts, similarity) for texts in text_slices(shard["text"]))


def _deduplicate_texts(prefiltered: DataFrame) -> DataFrame:
    candidates = prefiltered.where(col("text").isNotNull())
    return candidates.groupBy("text").agg(F.min("doc_id").alias("doc_id"))


def _copies(prefiltered: DataFrame) -> DataFrame:
    candidates = prefiltered.where(col("text").isNotNull())
    digests = candidates.select("doc_id", unhex(sha2("text", 256)).alias("digest"))
    rows = with_group_aggregates(
        digests, ["digest"], "doc_id", original=(F.min, "doc_id")
    )
    return rows.where(col("doc_id") != col("original")).select("doc_id", "original")


def _build_probed_postings(
    texts: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Build the posting lists that at least one text probes.

    Each list's ``pivot`` is its indexed text with the lowest fraction of unique segments
    (``oddity``).
    """
    shards, n_shards = census.group_into_shards(texts, SUSPECT_SHARD_BYTES)

    def count_keys(shard: pa.Table) -> pa.Table:
        keys = (
            (batch.keys(), batch.deletion_keys())
            for batch in _iter_segments(shard, similarity)
        )
        return census.count_shard_keys(
            shard, n_shards, *map(np.concatenate, zip(*keys))
        )

    def build_postings(shard: pa.Table, key_counts: pa.Table) -> pa.Table:
        totals = census.Totals.of(key_counts, n_kinds=2)
        tables = []
        row_offset = 0
        for batch in _iter_segments(shard, similarity):
            columns = batch.postings(totals)
            doc_ids = shard["doc_id"].take(row_offset + columns.pop("text"))
            tables.append(pa.table({"doc_id": doc_ids} | columns))
            row_offset += len(batch.sizes)
        return pa.concat_tables(tables)

    repeated_keys = census.find_repeated_keys(
        shards.applyInArrow(count_keys, census.KEY_COUNTS_SCHEMA)
    )
    schema = "doc_id long, key long, indexed boolean, probes boolean, oddity float"
    postings = stage(shards.cogroup(repeated_keys).applyInArrow(build_postings, schema))
    pivot_candidate = when(col("indexed"), struct("oddity", "doc_id"))
    aggregates = {"pivot": (F.min, pivot_candidate), "probed": (F.max, "probes")}
    posting_lists = with_group_aggregates(postings, ["key"], "doc_id", **aggregates)
    posting_lists = posting_lists.where(col("probed") & col("pivot").isNotNull())
    return stage(posting_lists.drop("probed", "oddity"))


def _select_pivots(postings: DataFrame) -> DataFrame:
    """For each text with candidates, select the one with the lowest ``oddity`` as its pivot."""
    return postings.where("probes").groupBy("doc_id").agg(F.min("pivot").alias("pivot"))


def _build_star_clusters(
    postings: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's ``pivot`` and ``label``: the pivot's id if they match, else its own."""

    def is_similar(texts: pa.Array, pivots: pa.Array) -> pa.Array:
        numerator, denominator = similarity.ratio.as_integer_ratio()
        shingle_sets = (
            map(similarity.shingles, side.to_pylist()) for side in (texts, pivots)
        )
        return pa.array(
            [
                denominator * len(a & b) >= numerator * len(a | b)
                for a, b in zip(*shingle_sets)
            ]
        )

    pivots = _select_pivots(postings)
    pairs = (
        pivots.where(col("doc_id") != col("pivot.doc_id"))
        .join(texts, "doc_id")
        .join(
            texts.toDF("pivot_text", "pivot_id"), col("pivot.doc_id") == col("pivot_id")
        )
    )
    matched = pairs.where(arrow_udf(is_similar, "boolean")("text", "pivot_text"))
    clusters = pivots.join(
        matched.select("doc_id", "pivot_id").distinct(), "doc_id", "left"
    )
    return clusters.select(
        "doc_id", "pivot", coalesce("pivot_id", "doc_id").alias("label")
    )


def _find_cross_cluster_candidates(
    postings: DataFrame, clusters: DataFrame, stage: Stage
) -> DataFrame:
    """Find the probe-side and index-side texts that share a posting list with another cluster.

    Either text of a similar pair finds the other, so only the one in the smaller cluster probes.
    Posting lists with the same minimum pivot overlap heavily and are merged into one ``pool``.
    """
    with_sizes = with_group_aggregates(
        clusters, ["label"], "doc_id", size=(F.sum, lit(1))
    )
    ranked = with_sizes.select("doc_id", "pivot", struct("size", "label").alias("rank"))
    rank = col("rank")
    posting_lists = with_group_aggregates(
        postings.drop("pivot").join(stage(ranked), "doc_id"),
        ["key"],
        "doc_id",
        lowest=(F.min, when(col("probes"), rank)),
        highest=(F.max, when(col("indexed"), rank)),
        centre=(F.min, "pivot"),
    )
    sides = array(
        when(col("probes") & (rank < col("highest")), True),
        when(col("indexed") & (rank > col("lowest")), False),
    )
    side = explode(array_compact(sides)).alias("probes")
    pool = col("centre.doc_id").alias("pool")
    return stage(posting_lists.select(pool, "doc_id", "rank.label", side).distinct())


def _find_verified_edges(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool,
) -> DataFrame:
    """Return verified edges between labels. With ``spanning``, keep a spanning forest per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        left = tile.filter(tile["probes"])
        right = tile.filter(pc.invert(tile["probes"]))
        shingle_sets = (
            list(map(similarity.shingles, side["text"].to_pylist()))
            for side in (left, right)
        )
        intersection, union = _compute_overlap_sizes(*shingle_sets)
        numerator, denominator = similarity.ratio.as_integer_ratio()
        a = left["label"].to_numpy()
        b = right["label"].to_numpy()
        rows, columns = np.nonzero(
            (denominator * intersection >= numerator * union) & (a[:, None] != b)
        )
        a, b = np.sort([a[rows], b[columns]], axis=0)
        scores = intersection[rows, columns] / union[rows, columns]
        edges = pa.table({"a": a, "b": b, "similarity": scores})
        return edges.filter(_is_spanning_edge(a, b)) if spanning else edges

    weight = greatest(length("text"), lit(TILE_BYTES // TILE_TEXTS)).alias("weight")
    weighted = with_group_aggregates(
        candidates.join(texts.select("doc_id", weight), "doc_id"),
        ["pool"],
        "doc_id",
        left=(F.sum, when(col("probes"), col("weight"))),
        right=(F.sum, when(~col("probes"), col("weight"))),
    )
    tiles = weighted.drop("weight").distinct().join(texts, "doc_id")
    for side, is_on_side in (("left", col("probes")), ("right", ~col("probes"))):
        n_blocks = ceil(col(side) / TILE_BYTES)
        hash_block = array(pmod(xxhash64("text"), n_blocks))
        blocks = when(is_on_side, hash_block).otherwise(sequence(lit(0), n_blocks - 1))
        tiles = tiles.withColumn(side, explode(blocks))
    schema = "a long, b long, similarity double"
    return tiles.groupBy("pool", "left", "right").applyInArrow(verify_tile, schema)


def _compute_overlap_sizes(
    left: list[set], right: list[set]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the intersection and union sizes for every pair of a left and a right set.

    XOR-ing two sets with a common base preserves their symmetric difference. Choosing the base by
    majority vote over a few sets keeps the deltas small, so a narrow matrix product compares them.
    """
    a, b, c = [*right[:3], set(), set(), set()][:3]
    base = a & b | a & c | b & c
    deltas = [[shingles ^ base for shingles in side] for side in (left, right)]
    common_shingles = set().union(*deltas[0]) & set().union(*deltas[1])
    vocabulary = {shingle: i for i, shingle in enumerate(common_shingles)}

    def iter_indicator_matrices(side: list[set]) -> Iterator[np.ndarray]:
        filtered_deltas = [delta & common_shingles for delta in side]
        rows = lengths_to_segment_ids([len(delta) for delta in filtered_deltas])
        columns = np.fromiter(
            map(vocabulary.get, chain.from_iterable(filtered_deltas)), np.intp
        )
        for start in range(0, len(vocabulary), _MATRIX_COLUMNS):
            matrix = np.zeros(
                (len(side), min(len(vocabulary) - start, _MATRIX_COLUMNS)), np.float32
            )
            in_block = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
            matrix[rows[in_block], columns[in_block] - start] = 1
            yield matrix

    def sum_pairwise_sizes(sides: list[list[set]]) -> np.ndarray:
        return np.add.outer(*(np.fromiter(map(len, side), np.int64) for side in sides))

    differences = sum_pairwise_sizes(deltas)
    for left_block, right_block in (
        zip(*map(iter_indicator_matrices, deltas)) if vocabulary else ()
    ):
        differences -= 2 * (left_block @ right_block.T).astype(np.int64)
    intersection = (sum_pairwise_sizes([left, right]) - differences) // 2
    return intersection, intersection + differences


def _is_spanning_edge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Use union-find to flag each edge whose endpoints are not connected by earlier edges."""
    parents = {}

    def find_root(label: int) -> int:
        while (parent := parents.get(label, label)) != label:
            parents[label] = label = parents.get(parent, parent)
        return label

    is_spanning = np.zeros(len(a), bool)
    for i, endpoints in enumerate(zip(a.tolist(), b.tolist())):
        low, high = sorted(map(find_root, endpoints))
        parents[high], is_spanning[i] = low, low != high
    return is_spanning
