"""Byte-level BPE encoding and decoding.

The encoder does not replay merges on the text. A token sequence is the BPE encoding of its bytes
if and only if every adjacent pair is *compatible*: their concatenated bytes encode to those two
tokens. The encoder therefore takes the longest Aho-Corasick match at each position and backtracks
to shorter tokens when a pair is incompatible. Every prefix has only one compatible sequence, so no
position is entered twice and encoding runs in linear time.
"""

import base64
import math
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from coldframe.llm.arrays import (
    batches_by_weight,
    from_list_array,
    lengths_to_offsets,
    to_list_array,
)
from coldframe.llm.texts import flatten, map_texts, to_binary_array

# Contractions, then words, numbers and punctuation with their leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. tiktoken's patterns treat them as unassigned, so they
# are split like the noncharacter below, regardless of the Unicode version `regex` supports.
RECENT_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5"
    "\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
NONCHARACTER = "\uffff"

# Per-worker cache limits. These bound memory usage and do not affect the token ids.
REMEMBERED_PIECES = 650_000
MAX_CACHED_PIECE_LENGTH = 32
REMEMBERED_PAIRS = 300_000

DECODE_BATCH_TOKENS = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class BacktrackingEncoder(dict):
    """Cache that maps text pieces to packed token ids, computed on first access.

    Tokens are stored as Latin-1 strings (one character per byte), as the automaton requires.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}

    def __missing__(self, piece: str) -> bytes:
        symbols = piece.encode().decode("latin-1")
        tokens = [symbols] if symbols in self.ranks else self._backtrack(symbols)
        packed_ids = array("i", map(self.ranks.get, tokens)).tobytes()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            _cache_put(self, piece, packed_ids, REMEMBERED_PIECES)
        return packed_ids

    def _backtrack(self, symbols: str) -> list[str]:
        candidates = [[] for _ in symbols]
        for end, token in self.automaton.iter(symbols):
            candidates[end + 1 - len(token)].append(token)
        tokens, position = [""], 0
        while position < len(symbols):
            if not candidates[position]:
                position -= len(tokens.pop())
                continue
            longest_match = candidates[position].pop()
            pair = tokens[-1], longest_match
            if (is_compatible := self.pairs.get(pair)) is None:
                is_compatible = _cache_put(
                    self.pairs, pair, self._compatible(*pair), REMEMBERED_PAIRS
                )
            if is_compatible:
                tokens.append(longest_match)
                position += len(longest_match)
        return tokens[1:]

    def _compatible(self, left: str, right: str) -> bool:
        """Return whether BPE merges on the concatenated bytes reproduce exactly these tokens."""
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            if (min_rank := min(ranks)) == math.inf:
                break
            merge_idx = ranks.index(min_rank)
            parts[merge_idx] += parts.pop(merge_idx + 1)
        return parts == ([left, right] if left else [right])


def _cache_put(cache: dict, key, value, max_size: int):
    """Cache and return a value. When full, evict the newer half, as common keys tend to come first."""
    if len(cache) >= max_size:
        oldest_entries = dict(islice(cache.items(), max_size // 2))
        cache.clear()
        cache.update(oldest_entries)
    cache[key] = value
    return value


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``token_ids`` by encoding the full ``text``. Does not shuffle.

    Null or empty text yields an empty array. There are no special tokens. All rows are preserved.
    """
    token_ids = map_texts(
        "text", _make_encoder(docs.sparkSession, vocabulary), "array<int>"
    )
    return docs.withColumn("token_ids", token_ids)


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids`` to bytes. Does not shuffle.

    A null array yields empty bytes. A null or out-of-vocabulary id raises an error.
    """
    decode_udf = arrow_udf(_make_decoder(docs.sparkSession, vocabulary), "binary")
    return docs.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one UDF, as chaining them would encode twice."""
    encoder, decoder = (
        factory(docs.sparkSession, vocabulary)
        for factory in (_make_encoder, _make_decoder)
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.record_batch(
            {"token_ids": ids, "decoded": decoder(ids)}
        ).to_struct_array()

    result = map_texts(
        "text", encode_and_decode, "token_ids array<int>, decoded binary"
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.Array]:
    broadcast_state = spark.sparkContext.broadcast({"ranks": vocabulary.ranks})
    splitter = regex.compile(vocabulary.pattern)

    def pretokenize(text: str, has_recent_chars: bool) -> list[str]:
        if not has_recent_chars:
            return splitter.findall(text, concurrent=False)
        masked = regex.sub(RECENT_CHARACTERS, NONCHARACTER, text)
        return [
            text[match.start() : match.end()] for match in splitter.finditer(masked)
        ]

    def encode_batch(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values, so storing the encoder here keeps its cache across tasks.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = BacktrackingEncoder(
                broadcast_state.value["ranks"]
            )
        encode_piece = broadcast_state.value["encoder"].__getitem__
        has_recent_chars = pc.match_substring_regex(
            texts, RECENT_CHARACTERS
        ).to_pylist()
        pretokenized = map(pretokenize, texts.to_pylist(), has_recent_chars)
        packed_ids = [b"".join(map(encode_piece, pieces)) for pieces in pretokenized]
        offsets = lengths_to_offsets([len(ids) // 4 for ids in packed_ids])
        return to_list_array(offsets, np.frombuffer(b"".join(packed_ids), np.int32))

    return encode_batch


def _make_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
    )
    broadcast_tokens = spark.sparkContext.broadcast(tokens)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        offsets, ids = from_list_array(id_lists)
        if (
            id_lists.flatten().null_count
            or (pieces := broadcast_tokens.value.take(ids)).null_count
        ):
            raise ValueError("a token id is not in the vocabulary")
        byte_offsets, data = flatten(pieces)
        return to_binary_array(byte_offsets[offsets], data)

    def decode_in_batches(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        batches = batches_by_weight(lengths, DECODE_BATCH_TOKENS)
        return pa.concat_arrays([decode_batch(id_lists[rows]) for rows in batches])

    return decode_in_batches
