"""Tests for the corpus queries against their reference SQL in DuckDB."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coldframe.llm import queries, queries_sql
from tests.llm.support import apply_random_edits, random_text
from tests.support import assert_same_table, run_sql

CASES = {
    queries.url_verdicts: queries_sql.MATCHING_URL_RULES,
    queries.jaccard_groups: queries_sql.SHINGLE_COMPONENTS,
    queries.license_scan: queries_sql.BASE_LICENSE_MATCHES,
    queries.warc_round_trip: queries_sql.RESPONSES_AND_REVISITS,
}

# Synthetic texts and URLs are built by concatenating these parts at random.
TEXT_PARTS = [
    "MIT",
    " license",
    "CC-BY",
    " cc",
    " by",
    "Apache\n",
    "GNU general public",
    "É",
    "é",
]
TEXT_PARTS += [" ", "\x0b", "\x1c", "\xa0", "_", "1", "WARC/1.1\r\n", "\r\n\r\n"]
URL_PARTS = [
    ["http://", "x://", "", "://"],
    ["Example.ORG", "a.example.org", "borg", "org", "É.com", "com", "a.com:80", ""],
    ["", "/", "/es/", "/en/1", "/en/", "/fr/x", "/de/", "/DE/"],
    ["", "?u=http://a.com/de/", "#/es/", "\n"],
]


@pytest.fixture(scope="module", params=["delivered", "awkward"])
def folder(request, corpus_dir, tmp_path_factory):
    """Return the sample corpus path, or one with nulls, duplicate ids and rows, and chained near-duplicates."""
    if request.param == "delivered":
        return corpus_dir
    rng = random.Random(5)
    path = tmp_path_factory.mktemp("awkward")
    texts = [random_text(rng, 120)]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], rng.randint(1, 3)))
    texts += ["".join(rng.choices(TEXT_PARTS, k=rng.randrange(12))) for _ in range(300)]
    texts += [None] * 3
    ids = [rng.choice([None, 7, *[n, -n] * 10]) for n in range(len(texts))]
    urls = [None, *("".join(map(rng.choice, URL_PARTS)) for _ in texts[1:])]
    tables = {
        "documents": pa.table({"doc_id": ids, "text": texts}),
        "pages": pa.table({"page_id": ids, "url": urls, "html": texts}),
    }
    for name, table in tables.items():
        pq.write_table(
            pa.concat_tables([table, table[25:45]]), path / f"{name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize("query", CASES)
def test_query_matches_reference_sql(spark, folder, query):
    expected = run_sql(folder, CASES[query])
    assert_same_table(
        query(spark, folder).toArrow().select(expected.schema.names), expected
    )
