"""Per-shard inverted index with block-max WAND search (Ding and Suel, SIGIR 2011).

Queries are evaluated in batches, block by block. A query skips the whole shard if its score upper
bound is below its threshold. Otherwise, short posting lists are processed first to give each
document a partial score. Long lists use shallow moves, contributing only their block maxima. A
block is skipped unless it has a pivot, a document whose upper bound reaches the query's threshold.
The threshold is the k-th best score so far, and rises as blocks are scored.

Pruning uses float32 with a margin for rounding error. Hits are rescored in float64.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from coldframe.llm.arrays import (
    batches_by_weight,
    from_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_bounds,
)

BLOCK_DOCS = 512
# Cost of accumulating a single posting, measured in matrix multiplication cells.
_CELLS_PER_POSTING = 200
# Posting lists are padded to whole runs of this length, so each run is copied in one operation.
_RUN = 8
# Maximum cells in an index's dense long-list matrix and in one query batch's accumulators.
_LONG_CELLS, _WALK_CELLS = 1 << 23, 1 << 22
# Postings and accumulators processed per step, sized to fit in the CPU cache.
_STEP_ENTRIES = 1 << 16

_BATCH_TYPES = {
    "ids": "<i8",
    "floors": "<f8",
    "offsets": "<i8",
    "entries": "<i4",
    "terms": "<i8",
    "weights": "<f8",
}
PACKED_BATCH_SCHEMA = ", ".join(f"{name} binary" for name in _BATCH_TYPES)


@dataclass(frozen=True)
class QueryBatch:
    """Queries whose ``entries`` index shared (term, weight) pairs, so each is looked up once."""

    ids: np.ndarray
    floors: np.ndarray
    offsets: np.ndarray
    entries: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, queries: pa.RecordBatch) -> "QueryBatch":
        """Build a batch from ``query_id``, ``floor``, and list columns ``terms`` and ``weights``."""
        offsets, terms = from_list_array(queries["terms"])
        weights = from_list_array(queries["weights"])[1]
        order = np.lexsort((terms, weights))
        bounds = run_bounds(terms[order], weights[order])
        entries = np.empty(len(terms), np.int32)
        unique_idx = order[bounds[:-1]]
        entries[order] = lengths_to_segment_ids(np.diff(bounds))
        ids = queries["query_id"].to_numpy()
        min_scores = queries["floor"].to_numpy()
        batch = cls(
            ids, min_scores, offsets, entries, terms[unique_idx], weights[unique_idx]
        )
        return batch.take(np.flatnonzero(batch.sizes))

    @classmethod
    def unpacked(cls, row: pa.RecordBatch) -> "QueryBatch":
        """Deserialise a row produced by :meth:`packed`."""
        return cls(
            *(
                np.frombuffer(row[name][0].as_buffer(), dtype)
                for name, dtype in _BATCH_TYPES.items()
            )
        )

    def packed(self) -> pa.RecordBatch:
        """Serialise the batch to a single row with schema ``PACKED_BATCH_SCHEMA``."""
        arrays = {
            name: getattr(self, name).astype(dtype)
            for name, dtype in _BATCH_TYPES.items()
        }
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )

    @property
    def sizes(self) -> np.ndarray:
        """Number of entries in each query."""
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "QueryBatch":
        """Select queries by row index. ``rows`` must be in ascending order."""
        if len(rows) == len(self.ids):
            return self
        spans = zip(self.offsets[rows].tolist(), self.offsets[rows + 1].tolist())
        return replace(
            self,
            ids=self.ids[rows],
            floors=self.floors[rows],
            offsets=lengths_to_offsets(self.sizes[rows]),
            entries=np.concatenate(
                [self.entries[:0], *(self.entries[start:end] for start, end in spans)]
            ),
        )


@dataclass(frozen=True)
class _Terms:
    """A subset of a query batch's terms, stored as posting list IDs and weights."""

    offsets: np.ndarray
    lists: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> "_Terms":
        indices = np.flatnonzero(mask)
        offsets = np.searchsorted(indices, self.offsets)
        return _Terms(offsets, self.lists.take(indices), self.weights.take(indices))


def _rounding_safety_factor(term_counts: np.ndarray) -> np.ndarray:
    """Return a factor covering float32 rounding error in two sums of ``term_counts`` products."""
    return np.maximum(1 - 2 * (term_counts + 4) * float(np.finfo(np.float32).eps), 0)


def _filter_by_thresholds(
    candidates: list[tuple], thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, document) candidates that meet their threshold, sorted by document."""
    rows, docs, scores = map(np.concatenate, zip(*candidates))
    selected = np.flatnonzero(scores >= thresholds[rows])
    selected = selected[np.argsort(docs[selected])]
    return rows[selected], docs[selected]


class ShardIndex:
    """Posting lists of documents and their *impacts*, the document-side factor of a term's score.

    List IDs are assigned by descending length. The last list is an empty sentinel for unknown terms.
    """

    def __init__(
        self,
        ids: np.ndarray,
        term_counts: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ):
        """Index documents with ``term_counts`` terms each. Similar documents should be adjacent."""
        self.ids = ids
        self.n_blocks = -(-len(ids) // BLOCK_DOCS)
        self.block_docs = -(-len(ids) // self.n_blocks)
        self.width = self.n_blocks * self.block_docs
        self.n_blocks_scored = 0
        self._offsets = lengths_to_offsets(term_counts)
        self._impacts = impacts
        self._lists = self._number_lists(terms)
        docs = np.repeat(
            np.arange(len(ids), dtype=np.min_scalar_type(self.width)), term_counts
        )
        self._invert(self._lists, docs, impacts.astype(np.float32))
        self._one_doc = np.zeros(len(self.lengths))
        n_queries = max(_WALK_CELLS // max(self.width, self._long.shape[1]), 1)
        self._accumulators = np.empty((n_queries, self.width), np.float32)

    def _number_lists(self, terms: np.ndarray) -> np.ndarray:
        codes, vocabulary = pd.factorize(terms, size_hint=_STEP_ENTRIES)
        lengths = np.bincount(codes)
        order = np.argsort(-lengths)
        self.vocabulary, self.lengths = pd.Index(vocabulary[order]), np.append(
            lengths[order], 0
        )
        return np.argsort(order).astype(np.int32)[codes]

    def _invert(
        self, list_ids: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ) -> None:
        """Store posting lists as fixed-size runs, and the longest also as a dense matrix per block."""
        order = list_ids.astype(np.int64) << 32
        order |= np.arange(len(list_ids), dtype=np.int32)
        order.sort()
        order &= 0xFFFFFFFF
        list_ids = list_ids[order]
        docs = docs[order]
        impacts = impacts[order]
        del order
        offsets = lengths_to_offsets(self.lengths)
        self._maxima = np.append(
            np.maximum.reduceat(impacts, offsets[:-2]), np.float32(0)
        )

        n_runs = -(-self.lengths // _RUN)
        run_offsets = lengths_to_offsets(n_runs)
        self._runs = np.column_stack([run_offsets[:-1], n_runs]).astype(np.int32)
        positions = concat_ranges(_RUN * run_offsets[:-1], self.lengths)
        # Padding has zero impact and cycles through documents, as repeated adds to one would stall.
        self._run_docs = np.resize(
            np.arange(self.width, dtype=docs.dtype), (run_offsets[-1], _RUN)
        )
        self._run_impacts = np.zeros((run_offsets[-1], _RUN), np.float32)
        self._run_docs.ravel()[positions], self._run_impacts.ravel()[positions] = (
            docs,
            impacts,
        )

        n_long = np.count_nonzero(self.lengths * _CELLS_PER_POSTING > self.width)
        n_long = min(n_long, _LONG_CELLS // self.width)
        blocks, positions = np.divmod(docs[: offsets[n_long]], self.block_docs)
        self._long = np.zeros((self.n_blocks, n_long, self.block_docs), np.float32)
        self._long[blocks, list_ids[: len(blocks)], positions] = impacts[: len(blocks)]
        self._block_maxima = self._long.max(axis=2)

    def search(self, queries: QueryBatch | pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each query's top ``k`` documents with a positive score of at least its ``floor``.

        Scores are summed in query term order, so they are identical across shards.
        """
        if not isinstance(queries, QueryBatch):
            queries = QueryBatch.of(queries)
        list_ids = self.vocabulary.get_indexer(queries.terms)
        list_ids += (list_ids < 0) * len(self.lengths)
        max_term_scores = (queries.weights * self._maxima[list_ids]).take(
            queries.entries
        )
        upper_bounds = np.add.reduceat(max_term_scores, queries.offsets[:-1])
        active_rows = np.flatnonzero(
            upper_bounds > queries.floors * _rounding_safety_factor(queries.sizes)
        )
        hits = [(queries.ids[:0], self.ids[:0], np.empty(0))]
        if n_batches := -(-len(active_rows) // len(self._accumulators)):
            batches, list_ids = np.array_split(active_rows, n_batches), list_ids.astype(
                np.int32
            )
            hits += [self._best(queries.take(rows), list_ids, k) for rows in batches]
        return pa.record_batch(
            [*map(np.concatenate, zip(*hits))], ["query_id", "doc_id", "score"]
        )

    def _best(
        self, queries: QueryBatch, list_ids: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query IDs, document IDs and scores of the top-k hits for one query batch."""
        entries = queries.entries.astype(np.intp)
        terms = _Terms(
            queries.offsets, list_ids.take(entries), queries.weights.take(entries)
        )
        rows = np.empty(0, int)
        docs = np.empty(0, int)
        scores = np.empty(0)
        for new_rows, new_docs in self._contenders(terms, queries.floors, k):
            rows = np.append(rows, new_rows)
            docs = np.append(docs, new_docs)
            scores = np.concatenate(
                [scores, *self._exact_scores(terms, new_rows, new_docs)]
            )
            order = np.lexsort((self.ids[docs], -scores, rows))
            meets_min_score = scores >= queries.floors[rows]
            top_k = order[
                (concat_ranges(0, np.bincount(rows)) < k) & meets_min_score[order]
            ]
            rows = rows[top_k]
            docs = docs[top_k]
            scores = scores[top_k]
        return queries.ids[rows], self.ids[docs], scores

    def _long_weights(self, terms: _Terms) -> np.ndarray:
        """Build the dense matrix of query weights for the long posting lists.

        Lists are treated as long when they cover enough documents and enough queries in this batch
        that matrix multiplication is faster than accumulating their postings individually.
        """
        n_queries = len(terms.offsets) - 1
        max_long = self._long.shape[1]
        query_counts = np.bincount(
            np.minimum(terms.lists, max_long), minlength=max_long
        )[:max_long]
        cost_savings = (
            query_counts * self.lengths[:max_long] * _CELLS_PER_POSTING
            - n_queries * self.width
        )
        n_long = int(lengths_to_offsets(cost_savings).argmax())
        long_terms = terms.where(terms.lists < n_long)
        flat_idx = (
            np.repeat(n_long * np.arange(n_queries), np.diff(long_terms.offsets))
            + long_terms.lists
        )
        weights = np.zeros((n_queries, n_long), np.float32)
        np.add.at(weights.ravel(), flat_idx, long_terms.weights.astype(np.float32))
        return weights

    def _partial_scores(self, short_terms: _Terms) -> np.ndarray:
        """Accumulate scores from the short posting lists into a query-by-document matrix."""
        run_starts, n_runs = self._runs.take(short_terms.lists, axis=0).T
        run_offsets = lengths_to_offsets(n_runs)
        weights = short_terms.weights.astype(np.float32)
        shifts = run_starts - run_offsets[:-1]
        posting_offsets = _RUN * run_offsets[short_terms.offsets]
        partial_scores = self._accumulators[: len(posting_offsets) - 1]
        for step in batches_by_weight(
            np.diff(posting_offsets) + self.width, _STEP_ENTRIES
        ):
            term_slice = slice(
                short_terms.offsets[step.start], short_terms.offsets[step.stop]
            )
            term_idx = lengths_to_segment_ids(n_runs[term_slice])
            run_idx = shifts[term_slice].take(term_idx) + np.arange(
                run_offsets[term_slice.start], run_offsets[term_slice.stop]
            )
            docs = self._run_docs.take(run_idx, axis=0).ravel().astype(np.intp)
            term_scores = self._run_impacts.take(run_idx, axis=0).ravel()
            term_scores *= (
                weights[term_slice]
                .repeat(_RUN)
                .reshape(-1, _RUN)
                .take(term_idx, axis=0)
                .ravel()
            )
            bounds = (
                posting_offsets[step.start : step.stop + 1]
                - posting_offsets[step.start]
            )
            partial_scores[step].view(np.uint8).fill(0)
            for scores, (start, end) in zip(
                partial_scores[step], pairwise(bounds.tolist())
            ):
                np.add.at(scores, docs[start:end], term_scores[start:end])
        return partial_scores

    def _contenders(
        self, terms: _Terms, min_scores: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scan blocks and yield (query, document) pairs that meet the thresholds, in document order.

        Candidates are buffered until the thresholds are final, unless ties force an early flush.
        """
        weights = self._long_weights(terms)
        n_long = weights.shape[1]
        short_terms = terms.where(
            (terms.lists >= n_long) & (terms.lists < len(self.vocabulary))
        )
        partial_scores = self._partial_scores(short_terms).reshape(
            -1, self.n_blocks, self.block_docs
        )
        upper_bounds = (
            partial_scores.max(axis=2).T + self._block_maxima[:, :n_long] @ weights.T
        )

        top_scores = np.zeros((len(partial_scores), k), np.float32)
        safety_factors = _rounding_safety_factor(np.diff(terms.offsets))
        thresholds = np.maximum(min_scores * safety_factors, np.finfo(float).tiny)
        candidates = []
        for block, upper_bound in enumerate(upper_bounds):
            rows = np.flatnonzero(upper_bound >= thresholds)
            if not len(rows):
                continue
            self.n_blocks_scored += len(rows)
            row_indexer = rows if len(rows) < len(partial_scores) else slice(None)
            scores = weights[row_indexer] @ self._long[block, :n_long]
            scores += partial_scores[row_indexer, block]
            improved = np.flatnonzero(scores.max(axis=1) >= thresholds[rows])
            rows, scores = rows[improved], scores[improved]

            top_scores[rows] = np.sort(np.hstack([top_scores[rows], scores]))[:, -k:]
            thresholds[rows] = np.maximum(
                thresholds[rows], top_scores[rows, 0] * safety_factors[rows]
            )
            row_idx, positions = np.nonzero(scores >= thresholds[rows, None])
            candidates.append(
                (
                    rows[row_idx],
                    block * self.block_docs + positions,
                    scores[row_idx, positions],
                )
            )
            if sum(len(chunk[0]) for chunk in candidates) > _STEP_ENTRIES:
                yield _filter_by_thresholds(candidates, thresholds)
                candidates = []
        if candidates:
            yield _filter_by_thresholds(candidates, thresholds)

    def _exact_scores(
        self, terms: _Terms, rows: np.ndarray, docs: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield float64 candidate scores, one array per document. ``docs`` must be ascending."""
        starts = terms.offsets[rows]
        ends = terms.offsets[rows + 1]
        term_offsets = lengths_to_offsets(ends - starts)
        for start, end in pairwise(run_bounds(docs).tolist()):
            doc_slice = slice(
                self._offsets[docs[start]], self._offsets[docs[start] + 1]
            )
            doc_list_ids = self._lists[doc_slice].astype(np.intp)
            query_slices = list(
                map(slice, starts[start:end].tolist(), ends[start:end].tolist())
            )
            self._one_doc[doc_list_ids] = self._impacts[doc_slice]
            term_scores = self._one_doc.take(
                np.concatenate([terms.lists[span] for span in query_slices])
            )
            term_scores *= np.concatenate(
                [terms.weights[span] for span in query_slices]
            )
            self._one_doc[doc_list_ids] = 0
            yield np.add.reduceat(
                term_scores, term_offsets[start:end] - term_offsets[start]
            )
