"""Tests for language identification: held-out accuracy, rejection, and undetermined languages."""

import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from coldframe.llm import language, queries
from coldframe.llm.language import Vectors, fit_language_model, identify_languages
from coldframe.llm.texts import map_texts
from coldframe.sources.frames import from_rows
from tests.llm.support import make_documents, random_text, read_table_rows
from tests.support import get_executed_plan, collect_sorted

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    """Return a corpus directory with nulls, duplicate ids, wrong labels and texts without letters."""
    rng = random.Random(3)
    scripts = [("xx", "abcde"), ("yy", "αβγδε")]
    samples = [
        (lang, random_text(rng, 60, letters).encode()) for lang, letters in scripts * 40
    ]
    # Synthetic edge cases, including deliberately invalid UTF-8.
    edge_cases = [
        None,
        b"",
        b"12 ?!",
        b"\xff\xe3\x80",
        b"\xc3" + samples[0][1],
        b"1 " * 500 + samples[1][1],
    ]
    samples += [(lang, text) for lang in ("xx", None) for text in edge_cases] * 4
    samples += [(None, "жук щи".encode())] * 4
    rows = [(doc_id, *sample) for doc_id, sample in enumerate(samples)]
    rows += [*rows[::5], (0, *samples[1]), (None, *samples[2])]
    docs = from_rows(spark, rows, "doc_id long, lang string, text binary")
    data_dir = tmp_path_factory.mktemp("awkward")
    docs.withColumn("text", docs.text.cast("string")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def test_held_out_accuracy(spark, corpus_dir):
    labels = dict(read_table_rows(corpus_dir, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.98 * len(correct)


def test_each_document_is_scored_once(spark, awkward_dir, monkeypatch):
    n_scored = spark.sparkContext.accumulator(0)

    def spy_map_texts(text, compute, ddl):
        def count_and_compute(texts):
            n_scored.add(len(texts))
            return compute(texts)

        return map_texts(text, count_and_compute, ddl)

    monkeypatch.setattr(language, "map_texts", spy_map_texts)
    rows = queries.language_id(spark, awkward_dir).collect()
    assert n_scored.value == len(rows)


def test_radii_from_reused_scores_match_separate_scoring_pass(
    spark, awkward_dir, monkeypatch
):
    original_fit_radii = language.fit_radii
    models = []

    def spy_fit_radii(*args):
        models.append(original_fit_radii(*args))
        return models[-1]

    monkeypatch.setattr(language, "fit_radii", spy_fit_radii)
    actual = queries.language_id(spark, awkward_dir)
    held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    docs = queries.read(spark, awkward_dir, "documents")
    expected = identify_languages(
        docs, fit_language_model(docs.where(~held_out))
    ).select("doc_id", held_out, "language.lang", "language.score", "language.rejected")
    assert models[0].radii.tolist() == models[1].radii.tolist()
    assert collect_sorted(actual) == collect_sorted(expected)
    assert {row.rejected for row in actual.where("lang_pred != 'und'").collect()} == {
        False,
        True,
    }


def test_identification_uses_one_python_udf_and_no_shuffle(spark):
    model = fit_language_model(from_rows(spark, [("xx", "abc")], LABELLED_SCHEMA))
    plan = get_executed_plan(identify_languages(make_documents(spark, ["abc"]), model))
    assert plan.count("by_slices(") == 1 and "Exchange" not in plan


def test_letter_check_scans_prefix_before_full_text(spark, awkward_dir):
    docs = queries.read(spark, awkward_dir, "documents")
    plan = get_executed_plan(docs.where(language.is_labelled()).select("doc_id"))
    assert re.search(r"RLIKE\(cast\(substr.* OR RLIKE", plan)


def test_letters_are_detected_at_any_offset(spark):
    # Synthetic data: letters, symbols and invalid UTF-8 at each offset.
    letters = [b"a", "é".encode(), "漢".encode(), "𐐀".encode(), b"\xe3a"]
    non_letters = [b"", "€".encode(), b"\xe6\xbc", b"\xc1\xa1", b"\xed\xa0\x80"]
    rows = [
        ("xx", b"1" * n + suffix, suffix in letters)
        for n in range(70)
        for suffix in letters + non_letters
    ]
    rows += [("xx", None, False), (None, b"a", False)]
    docs = from_rows(spark, rows, "lang string, text binary, wanted boolean")
    labelled_df = docs.withColumn("text", docs.text.cast("string")).where(
        language.is_labelled()
    )
    assert collect_sorted(labelled_df.select("wanted")) == [(True,)] * 70 * len(letters)


def test_vectors_are_independent_of_other_rows_in_batch():
    def count_features(texts):
        return [
            (f.tolist(), n.tolist())
            for f, n in Vectors.counting(pa.array(texts)).rows()
        ]

    texts = ["", "a", "héllo", "", "b c"]
    assert count_features(texts) == [count_features([text])[0] for text in texts]


def test_scripts_get_separate_centroids_and_unseen_script_is_rejected(spark):
    rng = random.Random(2)
    scripts = [("xx", "abcde"), ("xx", "αβγδε"), ("yy", "vwxyz")]
    rows = [
        (lang, random_text(rng, 60, letters))
        for lang, letters in scripts
        for _ in range(40)
    ]
    rows += [rows[0]] * 50 + [(None, "abc"), ("zz", None), ("zz", "123")]
    model = fit_language_model(
        from_rows(spark, rows, LABELLED_SCHEMA), sample_per_language=60
    )
    texts = [random_text(rng, 20_000, letters) for _, letters in scripts]
    texts += ["жук щи", None, "", "12 ?!"]
    docs = make_documents(spark, texts).withColumn("language", lit("own"))
    predictions = [
        row.language for row in sorted(identify_languages(docs, model).collect())
    ]
    assert [pred.lang for pred in predictions[:3]] == ["xx", "xx", "yy"]
    assert predictions[0].centroid != predictions[1].centroid
    assert [pred.rejected for pred in predictions[:4]] == [False, False, False, True]
    assert predictions[4:] == [("und", 0.0, True, None)] * 3


def test_empty_tables(spark):
    model = fit_language_model(from_rows(spark, [], LABELLED_SCHEMA))
    result = identify_languages(make_documents(spark, ["abc"]), model)
    assert collect_sorted(result.select("language.lang", "language.score")) == [
        ("und", 0.0)
    ]
    assert identify_languages(make_documents(spark, []), model).collect() == []
