"""Build suffix arrays for collections of short strings, column by column.

Implements the Bauer-Cox-Rosone (BCR) algorithm with its longest common prefix (LCP) extension.
Each iteration inserts one more symbol of every string, right to left, into the collection's
Burrows-Wheeler transform (BWT) and updates the adjacent LCP values. An iteration scans the previous
state sequentially and writes the next one, so state can spill to sequential files and a task only
needs to load one collection's state at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from coldframe.llm.stores import resolve_filesystem

END_MARKER = 256


@dataclass(frozen=True)
class SuffixIndex:
    """Index of a collection's sorted suffixes, with the empty suffixes first.

    For each suffix, stores the preceding symbol (``END_MARKER`` for a full string), the LCP length
    with the previous suffix, and its position in the concatenated strings.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    positions: np.ndarray


def build_indexes(
    collections: Sequence[tuple[np.ndarray, np.ndarray]], folder: str, memory_bytes: int
) -> Iterator[SuffixIndex]:
    """Yield an index for each collection, given as the offsets and bytes of its non-empty strings.

    Once intermediate state exceeds ``memory_bytes``, later iterations spill to files in ``folder``.
    Each file is deleted after it is read.
    """
    max_length = max(
        (int(np.diff(offsets).max()) for offsets, _ in collections), default=0
    )
    lcp_type = np.min_scalar_type(max_length)
    builders = [
        _SuffixIndexBuilder(offsets, data, lcp_type) for offsets, data in collections
    ]
    buffer = _SpillBuffer(None)
    try:
        for column in range(max_length, -1, -1):
            with closing(buffer) as prev_buffer:
                buffer = _SpillBuffer(
                    folder if prev_buffer.sink.tell() > memory_bytes else None
                )
                with prev_buffer.rewound() as source:
                    for builder in builders:
                        for array in builder.insert(column, *builder.read(source)):
                            buffer.sink.write(array)
        with buffer.rewound() as source:
            for builder in builders:
                yield builder.finish(*builder.read(source))
    finally:
        buffer.close()


class _SpillBuffer:
    """Write-once, read-once buffer backed by a temporary file, or memory if ``folder`` is None."""

    def __init__(self, folder: str | None):
        self.store = None
        if folder is None:
            self.sink = pa.BufferOutputStream()
        else:
            self.store, root = resolve_filesystem(folder)
            self.store.create_dir(root)
            self.path = f"{root}/bwt-{uuid.uuid4().hex}"
            self.sink = self.store.open_output_stream(self.path)

    def rewound(self) -> pa.NativeFile:
        if self.store is None:
            return pa.BufferReader(self.sink.getvalue())
        self.sink.close()
        return self.store.open_input_stream(self.path)

    def close(self) -> None:
        self.sink.close()
        if self.store is not None:
            self.store.delete_file(self.path)
            self.store = None


class _SuffixIndexBuilder:
    """Index builder for one collection. Strings are left-aligned, so shorter ones start later."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray, lcp_type: np.dtype):
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        self.data, self.lcp_type = data, lcp_type
        self.starts = offsets[longest_first]
        self.lengths = np.diff(offsets)[longest_first]
        self.size = 0
        # Sorted row indices of the most recently inserted suffixes, and their string indices.
        self.newest = self.strings = np.zeros(0, np.intp)

    def read(self, source: pa.NativeFile) -> Iterator[np.ndarray]:
        for dtype in (np.dtype(np.uint8), self.lcp_type):
            yield np.frombuffer(source.read_buffer(self.size * dtype.itemsize), dtype)

    def insert(self, column: int, bwt: np.ndarray, lcp: np.ndarray) -> list[np.ndarray]:
        """Insert the suffixes that start at ``column`` and return the new BWT and LCP arrays."""
        n_strings = np.count_nonzero(self.lengths >= column)
        new_strings = np.arange(len(self.strings), n_strings)

        # A stable sort of the BWT gives each suffix's rank after its symbol is prepended.
        order = bwt.argsort(kind="stable")
        is_latest = np.zeros(self.size, bool)
        is_latest[self.newest] = True
        ranks = np.flatnonzero(is_latest.take(order))
        extended_strings = self.strings[np.searchsorted(self.newest, order[ranks])]
        self.strings = np.concatenate([new_strings, extended_strings])
        self.newest = np.concatenate([new_strings, n_strings + ranks])

        # Adjacent suffixes with the same first symbol have an LCP of 1 plus the LCP of their tails,
        # which is the range minimum between those tails in the previous LCP array.
        affected = np.column_stack([ranks, ranks + 1]).ravel()
        affected = affected[(affected > 0) & (affected < self.size)]
        affected = affected[bwt[order[affected - 1]] == bwt[order[affected]]]
        range_bounds = (
            np.column_stack([order[affected - 1], order[affected]]).ravel() + 1
        )
        prefix_lengths = (
            np.minimum.reduceat(np.append(lcp, lcp[:1]), range_bounds)[::2] + 1
        )

        self.size += n_strings
        is_existing = np.ones(self.size, bool)
        is_existing[self.newest] = False
        new_bwt = np.empty(self.size, np.uint8)
        new_lcp = np.zeros(self.size, self.lcp_type)
        new_bwt[is_existing], new_lcp[is_existing] = bwt, lcp
        new_bwt[self.newest] = self.data[self.starts[self.strings] + column - 1]
        new_lcp[n_strings + affected] = prefix_lengths
        return [new_bwt, new_lcp]

    def finish(self, bwt: np.ndarray, lcp: np.ndarray) -> SuffixIndex:
        """Set end markers and recover suffix positions by traversing each string backwards."""
        bwt = bwt.astype(np.uint16)
        bwt[self.newest] = END_MARKER
        lf_mapping = np.empty(self.size, np.intp)
        lf_mapping[bwt.argsort(kind="stable")] = len(self.starts) + np.arange(self.size)
        positions = np.empty(self.size, np.intp)
        rows = np.arange(len(self.starts))
        cursors = self.starts + self.lengths
        while len(rows):
            positions[rows] = cursors
            is_active = bwt[rows] != END_MARKER
            rows = lf_mapping[rows[is_active]]
            cursors = cursors[is_active] - 1
        return SuffixIndex(bwt, lcp, positions)
