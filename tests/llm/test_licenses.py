"""Tests for license phrases against a naive search, and SPDX expressions against Python boolean logic."""

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from coldframe.llm import license_expressions as expressions
from coldframe.llm import queries
from coldframe.llm.licenses import BASE_PHRASES, scan_licenses
from tests.llm.support import make_documents, normalized_words, read_table_rows
from tests.support import collect_sorted

MATCH_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")


def expected_base_matches(text):
    words = normalized_words(text)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_PHRASES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_match_positions_on_edge_cases(spark):
    texts = [
        None,
        "",
        "CC-BY cc_by\nCC  BY",
        "admit license, mit licenses, émit license",
        "cc by",
    ]
    texts += [
        "cc by",
        "é " * 50_000 + "GNU General\tPublic License; Apache License (MIT license)",
    ]
    docs = make_documents(spark, texts).withColumn("license", lit("own"))
    result = scan_licenses(docs).select(
        "doc_id", *(f"license.{name}" for name in MATCH_COLUMNS)
    )
    assert collect_sorted(result) == [
        (n, *expected_base_matches(text)) for n, text in enumerate(texts)
    ]
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_spdx_tags_and_notices_are_evaluated_against_policy(spark):
    tag = "SPDX-License-Identifier:"
    cases = {
        f"/* {tag} GPL-2.0+ OR MIT */ cc by-nc": ("gpl-2.0+ or mit", True, 0),
        f"{tag} MIT OR ISC\n# {tag} GPL-3.0": ("(mit or isc) and gpl-3.0", False, 0),
        f"{tag} (MIT AND\nISC)": (None, None, 1),
        "Licensed under CC BY-NC 4.0.": ("cc-by-nc", False, 0),
        "MIT License; Apache License, Version 2.0": ("mit and apache-2.0", True, 0),
        "nothing here": (None, None, 0),
    }
    results = [
        row.license
        for row in sorted(scan_licenses(make_documents(spark, list(cases))).collect())
    ]
    assert [(r.expression, r.permitted, r.n_bad_tags) for r in results] == list(
        cases.values()
    )
    assert results[0].labels == ["cc-by", "cc-by-nc", "gpl-2.0+", "mit"]
    assert 1 >= results[0].score > results[3].score > results[5].score == 0


def _combine_expressions(sides):
    (left, a), (right, b), operator = sides
    return f"({left}) {operator.upper()} ({right})", (
        (a and b) if operator == "and" else (a or b)
    )


LEAVES = st.sampled_from(
    [("a", True), ("b", False), ("a+ with x", True), ("b with y", True)]
)
TREES = st.recursive(
    LEAVES,
    lambda operand: st.tuples(operand, operand, st.sampled_from(["and", "or"])).map(
        _combine_expressions
    ),
)


@examples(deadline=None, database=None)
@given(TREES)
def test_formatting_with_minimal_parentheses_preserves_value(tree):
    text, expected = tree
    for expression in (text, expressions.format_expression(expressions.parse(text))):
        assert (
            expressions.is_permitted(expressions.parse(expression), {"a", "b with y"})
            == expected
        )


def test_operator_precedence_is_with_then_and_then_or():
    assert expressions.parse("a OR b AND c WITH d.") == "a b c d with and or".split()


@pytest.mark.parametrize(
    "text", ["", "or a", "a and", "(a", "()", "(a or b) with c", "a with (b)"]
)
def test_malformed_expressions(text):
    assert expressions.parse(text) is None


def test_query_matches_naive_search(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (n, *fields[:4], ",".join(fields[4]))
        for n, text in rows
        for fields in [expected_base_matches(text)]
    ]
    assert (
        collect_sorted(
            queries.license_scan(spark, corpus_dir).select("doc_id", *MATCH_COLUMNS)
        )
        == expected
    )
