"""Detect licence notices and SPDX tags in texts, and check them against an allowlist."""

import math
import re
from collections.abc import Collection, Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from coldframe.llm import license_expressions as expressions
from coldframe.llm.texts import PUNCTUATION_TABLE, map_texts

# Phrases that identify a licence family. Their match count and positions are reported.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Additional notices. In the expression, a match supersedes any shorter phrase it contains.
NOTICE_PHRASES = {
    "all rights reserved": "all-rights-reserved",
    "apache license 2.0": "apache-2.0",
    "apache license version 2.0": "apache-2.0",
    "boost software license": "bsl-1.0",
    "bsd 2-clause": "bsd-2-clause",
    "bsd 3-clause": "bsd-3-clause",
    "cc by-nc": "cc-by-nc",
    "cc by-nc-nd": "cc-by-nc-nd",
    "cc by-nc-sa": "cc-by-nc-sa",
    "cc by-nd": "cc-by-nd",
    "cc by-sa": "cc-by-sa",
    "cc0 1.0": "cc0-1.0",
    "creative commons attribution": "cc-by",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "creative commons attribution-sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}

# Licences that require at most attribution.
PERMISSIVE = frozenset(
    "0bsd apache apache-2.0 bsd bsd-2-clause bsd-3-clause bsl-1.0 cc-by cc-by-3.0 cc-by-4.0 "
    "cc0-1.0 isc mit public-domain unlicense zlib".split()
)

TAG = "spdx-license-identifier:"
TAG_CONFIDENCE = 0.99
# A phrase's false-positive probability is multiplied by this factor for each word it contains.
CONFIDENCE_DEFICIT_DECAY = 0.6

FINDINGS_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
    "labels array<string>, score double, expression string, permitted boolean, n_bad_tags long"
)


def _normalize_words(text: bytes) -> str:
    """Normalize a text to words surrounded by single spaces, decoded as one character per byte."""
    return b" ".join([b"", *text.translate(PUNCTUATION_TABLE).split(), b""]).decode(
        "latin-1"
    )


def _build_automaton(patterns: Mapping[str, object]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for key, value in patterns.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton


class LicenseScanner:
    """Matches all phrases in one Aho-Corasick pass, with a second pass if SPDX tags are present."""

    def __init__(
        self, base: Mapping[str, str], notices: Mapping[str, str], allowed: Collection
    ):
        self.allowed = frozenset(name.lower() for name in allowed)
        self.tags = _build_automaton({TAG: TAG})
        self.phrases = _build_automaton(
            {
                (key := _normalize_words(phrase.encode())): (
                    key.count(" ") - 1,
                    label,
                    phrase_map is base,
                )
                for phrase_map in ({TAG: None}, notices, base)
                for phrase, label in phrase_map.items()
            }
        )

    def scan(self, text: bytes) -> dict:
        """Scan one text and return a record matching ``FINDINGS_SCHEMA``."""
        words = _normalize_words(text)
        matches = sorted(self._places(words), key=lambda match: (match[0], -match[1]))
        base_matches = [
            (start, label) for start, _, label, is_base in matches if is_base
        ]
        labels = {label for _, _, label, _ in matches}
        tags = list(self._tagged_expressions(text)) if None in labels else []

        error_probs = {tuple(tag): 1 - TAG_CONFIDENCE for tag in tags if tag}
        labels = labels.union(*map(expressions.licenses, error_probs)) - {None}
        error_probs = error_probs or self._notices(matches)
        postfix = [
            token for i, term in enumerate(error_probs) for token in term + ("and",)[:i]
        ]
        return {
            "n_words": words.count(" ") - 1,
            "n_base": len(base_matches),
            "first_word": base_matches[0][0] if base_matches else None,
            "last_word": base_matches[-1][0] if base_matches else None,
            "base_labels": sorted({label for _, label in base_matches}),
            "labels": sorted(labels),
            "score": 1.0 - math.prod(error_probs.values()),
            "expression": expressions.format_expression(postfix) if postfix else None,
            "permitted": (
                expressions.is_permitted(postfix, self.allowed) if postfix else None
            ),
            "n_bad_tags": tags.count(None),
        }

    def _places(self, words: str) -> Iterator[tuple[int, int, str | None, bool]]:
        """Yield ``(start_word, n_words, label, is_base)`` for each match, including overlaps."""
        word_offset = char_offset = 0
        for end, (n_words, label, is_base) in self.phrases.iter(words):
            word_offset += words.count(" ", char_offset, end)
            char_offset = end
            yield word_offset - n_words, n_words, label, is_base

    def _tagged_expressions(self, text: bytes) -> Iterator[list[str] | None]:
        lowered = text.lower().decode("latin-1")
        rest_of_line = re.compile(rf"(?:(?!{TAG})[^\r\n])*")
        for end, _ in self.tags.iter(lowered):
            yield expressions.parse(rest_of_line.match(lowered, end + 1)[0])

    @staticmethod
    def _notices(matches: list[tuple]) -> dict[tuple[str], float]:
        """Return each matched licence's false-positive probability, ignoring nested matches."""
        error_probs, last_end = {}, 0
        for start, n_words, label, _ in matches:
            if label and start + n_words > last_end:
                last_end = start + n_words
                error_probs[label,] = min(
                    error_probs.get((label,), 1.0), CONFIDENCE_DEFICIT_DECAY**n_words
                )
        return error_probs


def scan_licenses(
    docs: DataFrame,
    allowed: Collection[str] = PERMISSIVE,
    base: Mapping[str, str] = BASE_PHRASES,
    notices: Mapping[str, str] = NOTICE_PHRASES,
) -> DataFrame:
    """Add or replace the ``license`` struct column with the findings from the full ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Fields:

    - ``n_words``: the number of words in the text;
    - ``n_base``: the number of base phrase matches;
    - ``first_word``, ``last_word``: the zero-based start of the first and last base phrase match;
    - ``base_labels``: the sorted, distinct labels of those matches;
    - ``labels``: the base labels, notice labels and licences named in SPDX tags;
    - ``expression``: all valid tags joined by ``and``, falling back to all notices;
    - ``permitted``: whether the ``allowed`` licences satisfy that expression;
    - ``score``: the confidence, from 0 to 1, that the text states any licence terms;
    - ``n_bad_tags``: the number of tags with a malformed expression, which are otherwise ignored.

    A text with no findings, such as a null or empty one, has score 0 and null positions,
    ``expression`` and ``permitted``. Preserves all rows and requires no shuffle.
    """
    scanner = LicenseScanner(base, notices, allowed)
    arrow_type = to_arrow_type(DataType.fromDDL(FINDINGS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(scanner.scan, texts.cast(pa.binary()).to_pylist()), arrow_type
        )

    return docs.withColumn("license", map_texts("text", scan_batch, FINDINGS_SCHEMA))
