"""Helpers for building small tables in the corpus tests. All generated text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from coldframe.sources.frames import from_rows

SYLLABLES = "ka lo mi nu pe ra si tu vo ze ön ñé".split()


def make_documents(spark, texts, ids=None) -> DataFrame:
    """Create a documents DataFrame from ``texts``, numbered from 0 unless ``ids`` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return from_rows(spark, rows, "doc_id long, text string")


def words(rng: random.Random, n_words: int, syllables=SYLLABLES) -> list[str]:
    """Generate random words of two to four syllables."""
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int, syllables=SYLLABLES) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, n_words, syllables))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to ``text``."""
    tokens = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def normalized_words(text: str | None) -> list[str]:
    """Split ``text`` into lowercase words, dropping ASCII punctuation."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    table: pa.Table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
