"""Tests for URL rules on hand-written cases, and character n-gram models against a Witten-Bell reference."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from coldframe.llm import queries, url_filter
from coldframe.llm.url_filter import ALLOW, BLOCK, Rule
from coldframe.sources.frames import from_rows
from tests.llm.support import words
from tests.support import get_executed_plan, collect_sorted


def make_pages(spark, urls):
    return from_rows(spark, list(enumerate(urls)), "page_id long, url string")


def log_likelihood(url, training_urls, order):
    def extract_ngrams(text):
        padded = "\x02" * order + re.sub("[^!-~]", " ", text) + "\x03"
        return [padded[i : i + order + 1] for i in range(len(text) + 1)]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for text in training_urls for ngram in extract_ngrams(text)):
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    total = 0
    for ngram in extract_ngrams(url):
        prob = 1 / 96
        for start in range(order, -1, -1):
            if counts := counts_by_context[ngram[start:-1]]:
                prob = (counts[ngram[-1]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        total += math.log(prob)
    return total / (len(url) + 1)


def test_parses_host_and_path_and_selects_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://É.com/fr/?u=http://a.com/de/": ("É.com", "/fr/", "com/fr/", ALLOW),
        "x://com/de/\n": ("com", "/de/\n", "com/de/", BLOCK),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://borg/": ("borg", "/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result = url_filter.match_rules(make_pages(spark, cases), queries.URL_RULES)
    assert [row[2:] for row in collect_sorted(result)] == list(cases.values())


@pytest.mark.parametrize("max_broadcast", [url_filter.MAX_BROADCAST_GRAMS, 10])
def test_scores_match_reference_estimator(
    spark, many_partitions, monkeypatch, max_broadcast
):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_GRAMS", max_broadcast)
    rng = random.Random(1)
    labelled = [(f"a.example/{word}", ALLOW) for word in words(rng, 30)]
    labelled += [(f"b.example/{rng.randrange(999)}", BLOCK) for _ in range(30)]
    labelled_df = from_rows(spark, labelled, "url string, verdict string")
    training_rows = collect_sorted(
        labelled_df.where("pmod(xxhash64(url), 5) > 0").distinct()
    )
    allowed, blocked = (
        [url for url, label in training_rows if label == verdict]
        for verdict in (ALLOW, BLOCK)
    )
    urls = ["a.example/kalo", "b.example/12", "", "~"]
    scored_df = url_filter.score_urls(
        make_pages(spark, urls), url_filter.fit_url_model(labelled_df, max_order=3)
    )
    expected = [
        log_likelihood(url, allowed, 3) - log_likelihood(url, blocked, 3)
        for url in urls
    ]
    assert [row[2] for row in collect_sorted(scored_df)] == pytest.approx(expected)


def test_urls_without_matching_rule_are_classified_by_model(spark):
    rng = random.Random(2)

    def make_article_urls(host, n):
        return [f"https://{host}/news/{'-'.join(words(rng, 3))}" for _ in range(n)]

    def make_ad_urls(host, n):
        return [f"http://{host}/click.php?id={rng.randrange(10**12)}" for _ in range(n)]

    urls = make_article_urls("new.example", 20) + make_ad_urls("new.example", 20)
    urls += [None, None, "", "http://x/" + "é1" * 20_000]
    urls += make_article_urls("good.example", 100) + make_ad_urls("bad.example", 100)
    pages = make_pages(spark, urls).withColumns(
        {name: lit(name) for name in ("salt", "score", "log_ratio")}
    )
    rules = [Rule(ALLOW, "good.example"), Rule(BLOCK, "bad.example")]
    classified_rows = sorted(url_filter.classify_urls(pages, rules).collect())
    assert [row.verdict for row in classified_rows[:40]] == [ALLOW] * 20 + [BLOCK] * 20
    assert len(classified_rows) == len(urls)
    assert all(0 <= row.p_allow <= 1 and row.salt == "salt" for row in classified_rows)


@pytest.mark.parametrize(
    "urls", [[], ["http://a.org/", "http://b.org/", "http://c.net/"]]
)
def test_allows_all_urls_when_trained_without_blocked_examples(spark, urls):
    classified_df = url_filter.classify_urls(make_pages(spark, urls), queries.URL_RULES)
    assert collect_sorted(classified_df.select("verdict", "p_allow")) == [
        (ALLOW, 0.5)
    ] * len(urls)


def test_query_classifies_every_page_without_python_udfs(spark, corpus_dir):
    result = queries.url_verdicts(spark, corpus_dir)
    assert not any(
        node in get_executed_plan(result)
        for node in ("Python", "Arrow", "Pandas", "NestedLoop")
    )
    all_pages = queries.read(spark, corpus_dir, "pages")
    assert collect_sorted(result.select("page_id")) == collect_sorted(
        all_pages.select("page_id")
    )
