"""Tokenization and word and n-gram hashing for text batches stored as flat byte arrays."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from coldframe.llm.arrays import (
    GOLDEN_GAMMA,
    batches_by_weight,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Bytes of text processed at a time. Intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 19

SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _make_normalization_table(separators: bytes) -> bytes:
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Translation tables that lowercase A-Z and replace separators with spaces.
WHITESPACE_TABLE = _make_normalization_table(string.whitespace.encode())
PUNCTUATION_TABLE = _make_normalization_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def text_or_empty(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Split the array into consecutive slices of about ``SLICE_BYTES``, keeping texts whole."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    row_bytes = pc.binary_length(texts).fill_null(0).to_numpy() + 16
    return (texts[rows] for rows in batches_by_weight(row_bytes, SLICE_BYTES))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to null-free slices of a text column, producing a ``return_type`` column."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, text_slices(texts))

    return arrow_udf(map_slices, return_type)(text_or_empty(text))


def flatten(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and concatenated bytes of a string or binary array. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from offsets and bytes; the inverse of :func:`flatten`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the 8 bytes at each position as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def normalize_texts(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and bytes of texts translated by ``table`` and space-padded on both ends."""
    offsets, data = flatten(texts)
    data = np.frombuffer(data.tobytes().translate(table), np.uint8)
    padded = np.insert(data, np.repeat(offsets, 2)[1:-1], SPACE)
    return offsets + 2 * np.arange(len(offsets)), padded


def normalize_prose(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`normalize_texts`, lowercasing all letters and blanking common punctuation."""
    offsets, data = normalize_texts(pc.utf8_lower(texts), PUNCTUATION_TABLE)
    # UTF-8 prefixes: C2 (Latin-1 symbols), E2 80 (general punctuation), E3 80 (CJK punctuation).
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data | 1 == 0xE3)
    punct_starts = punct_starts[data[punct_starts + 1] == 0x80]
    data[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = SPACE
    return offsets, data


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Text ``i`` has words ``offsets[i] .. offsets[i + 1] - 1``."""

    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray

    @classmethod
    def split(cls, byte_offsets: np.ndarray, data: np.ndarray) -> "Words":
        """Split normalized texts on spaces."""
        is_space = data == SPACE
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        return cls(np.searchsorted(starts, byte_offsets), starts, ends - starts, data)

    @classmethod
    def of_prose(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into lowercase words without punctuation."""
        return cls.split(*normalize_prose(texts))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes if given."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        chunks = uint64_windows(self.data)

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunk = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(chunk + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

        result = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            result,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            ),
        )
        return result


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of all word n-grams that do not cross a text boundary."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    n_windows = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:n_windows].copy()
    for shift in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[shift : shift + n_windows]
    return lengths_to_offsets(counts), mix64(
        hashes[concat_ranges(offsets[:-1], counts)]
    )
