"""Per-shard partition filter for set similarity joins (Deng, Li, Wen and Feng, VLDB 2015).

Similar sets differ in at most ``d`` shingles. Each set is hash-partitioned into segments, and each
segment is assigned a probe *level*: 0 to skip it, 1 to find sets with an identical segment, 2 to
also find those whose segment differs by one shingle. If the levels sum to more than ``d``, every
similar set is found in at least one segment. Sets are bucketed into size bands, each with a fixed
number of segments, and two sets are compared in the band of the larger one.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from coldframe.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    count_values_per_segment,
)
from coldframe.llm.census import Totals
from coldframe.llm.texts import WHITESPACE_TABLE, Words, normalize_texts, ngram_hashes

_MIN_BAND_RATIO = Fraction(11, 10)
_MAX_SET_SIZE = 1 << 31


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than
    ``shingle_words`` words yields one shingle; a text with no words has none and matches nothing.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's shingle set as tuples of words."""
        words = text.lower().split()
        return set(
            zip(*(words[n:] for n in range(min(self.shingle_words, len(words)))))
        )

    def hashed_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and 64-bit hashes of each text's distinct shingles."""
        words = Words.split(*normalize_texts(texts, WHITESPACE_TABLE))
        counts = np.diff(words.offsets)
        padding = np.where(counts > 0, np.maximum(self.shingle_words - counts, 0), 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        offsets, hashes = ngram_hashes(
            padded, lengths_to_offsets(counts + padding), self.shingle_words
        )
        hashes, _, offsets = count_values_per_segment(hashes, offsets)
        return offsets, hashes

    def band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band. Similar sets are at most one band apart."""
        numerator, denominator = max(
            1 / self.ratio**2, _MIN_BAND_RATIO
        ).as_integer_ratio()
        bounds = [1]
        while bounds[-1] < _MAX_SET_SIZE:
            bounds.append(
                min(
                    max(bounds[-1] * numerator // denominator, bounds[-1] + 1),
                    _MAX_SET_SIZE,
                )
            )
        return np.array(bounds)

    def max_difference(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two similar sets, given their total size."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return size_sums * (denominator - numerator) // (denominator + numerator)


@dataclass(frozen=True)
class Segments:
    """Partitioned shingle sets for a batch of texts.

    An *entry* is a (set, band) pair. Each non-empty set has one or two entries.
    """

    sizes: np.ndarray
    # Per entry: text index, required sum of probe levels, and segment offsets.
    texts: np.ndarray
    needed: np.ndarray
    offsets: np.ndarray
    # Per segment: the hash of its band and index, plus the sum of its shingle hashes.
    sums: np.ndarray
    # Per shingle of an entry: hash and segment index.
    shingles: np.ndarray
    homes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, similarity: SimilarityConfig) -> "Segments":
        """Partition each set for its own band, and for the next if it could have matches there."""
        set_offsets, hashes = similarity.hashed_shingles(texts)
        sizes = np.diff(set_offsets)
        band_bounds = similarity.band_tops()
        max_match_sizes = (
            sizes * similarity.ratio.denominator // similarity.ratio.numerator
        )
        base_bands = np.searchsorted(band_bounds, sizes)
        n_bands = (sizes > 0).astype(int) + (max_match_sizes > band_bounds[base_bands])
        rows = lengths_to_segment_ids(n_bands)
        bands = concat_ranges(base_bands, n_bands)
        required_levels = (
            similarity.max_difference(
                sizes[rows] + np.minimum(max_match_sizes[rows], band_bounds[bands])
            )
            + 1
        )

        n_segments = similarity.max_difference(2 * band_bounds[bands]) + 1
        offsets = lengths_to_offsets(n_segments)
        shingles = hashes[concat_ranges(set_offsets[rows], sizes[rows])]
        segment_ids = (shingles >> 33).view(np.int64) * np.repeat(
            n_segments, sizes[rows]
        ) >> 31
        segment_ids += np.repeat(offsets[:-1], sizes[rows])
        sums = mix64(concat_ranges(bands << 32, n_segments).view(np.uint64))
        np.add.at(sums, segment_ids, shingles)
        return cls(sizes, rows, required_levels, offsets, sums, shingles, segment_ids)

    def keys(self) -> np.ndarray:
        """Return a hash key for each segment's subset of shingles."""
        return mix64(self.sums)

    def deletion_keys(self) -> np.ndarray:
        """Return, for each shingle, the key of its segment with that shingle removed."""
        return mix64(self.sums[self.homes] - self.shingles)

    def may_link(self, totals: Totals) -> np.ndarray:
        """Return a mask of the texts that have too few unique segments to rule out a match."""
        (key_counts,) = totals[self.keys()]
        n_unique = np.diff(lengths_to_offsets(key_counts == 0)[self.offsets])
        return (
            np.bincount(self.texts[n_unique < self.needed], minlength=len(self.sizes))
            > 0
        )

    def postings(self, totals: Totals) -> dict[str, np.ndarray]:
        """Build postings for the keys each text is ``indexed`` under and the keys it ``probes``.

        ``totals`` counts each key both as a segment and as a one-deletion neighbour. Neighbours are
        indexed under the key's bitwise complement. ``oddity`` is the fraction of unique segments.
        """
        keys = self.keys()
        deletion_keys = self.deletion_keys()
        (n_equal, n_larger), (n_smaller, _) = totals[keys], totals[deletion_keys]
        n_equal = np.maximum(n_equal - 1, 0)
        n_near = n_larger + np.bincount(self.homes, n_smaller, len(keys)).astype(
            np.int64
        )
        entries = lengths_to_segment_ids(np.diff(self.offsets))
        levels = self._cheapest_levels(entries, n_equal, n_near)

        probes_equal = (levels >= 1) & (n_equal > 0)
        probes_near = (levels == 2) & (n_near > 0)
        # An entry whose probes return no candidates has no match, so it need not be indexed either.
        active = np.isin(entries, entries[probes_equal | probes_near])
        has_smaller = n_smaller > 0
        segment_ids = np.arange(len(keys))
        posting_specs = [
            (keys, segment_ids, active & (n_equal + n_larger > 0), True, probes_equal),
            (~keys, segment_ids, probes_near & (n_larger > 0), False, True),
            (
                deletion_keys,
                self.homes,
                probes_near[self.homes] & has_smaller,
                False,
                True,
            ),
            (~deletion_keys, self.homes, active[self.homes] & has_smaller, True, False),
        ]
        key, segment, mask, indexed, probes = (
            np.concatenate(parts)
            for parts in zip(*(np.broadcast_arrays(*spec) for spec in posting_specs))
        )
        entry = entries[segment[mask]]
        unique_fraction = np.bincount(entries, n_equal == 0) / np.diff(self.offsets)
        return {
            "text": self.texts[entry],
            "key": key[mask].view(np.int64),
            "indexed": indexed[mask],
            "probes": probes[mask],
            "oddity": unique_fraction[entry].astype(np.float32),
        }

    def _cheapest_levels(
        self, entries: np.ndarray, equal_costs: np.ndarray, near_costs: np.ndarray
    ):
        """Assign probe levels greedily, choosing the increments that add the fewest candidates."""
        costs = np.concatenate([equal_costs, np.maximum(equal_costs, near_costs)])
        order = np.lexsort((costs, np.tile(entries, 2)))
        selected = order[concat_ranges(2 * self.offsets[:-1], self.needed)]
        return np.bincount(selected, minlength=len(costs)).reshape(2, -1).sum(axis=0)
