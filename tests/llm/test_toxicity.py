"""Tests for ordinal regression on synthetic toxic terms and held-out accuracy on labelled documents."""

import os
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from coldframe.llm import queries, toxicity
from coldframe.sources.frames import from_rows
from tests.llm.support import make_documents, random_text
from tests.support import collect_sorted

GRADES_SCHEMA = "doc_id long, grade int"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.random((30, 4)) < 0.4
    grades = rng.integers(0, 4, 30)
    examples = toxicity._Examples(
        np.arange(4), np.ones(4), *np.nonzero(features), grades
    )

    def loss(parameters):
        thresholds = np.array([-np.inf, *parameters[4:].cumsum(), np.inf])
        cumulative_probs = 1 / (
            1 + np.exp((features @ parameters[:4])[:, None] - thresholds)
        )
        return -np.log(np.diff(cumulative_probs)[np.arange(30), grades]).sum()

    params = rng.random(7) + 0.2
    numerical_grad = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(7)
    ]
    assert toxicity._compute_gradient(
        examples, params[:4], params[4:]
    ) == pytest.approx(numerical_grad, abs=1e-5)


def test_learns_ordered_grades_independent_of_text_length(spark):
    rng = random.Random(6)
    toxic_terms = ["", "grumph", "blargh", "zoggle"]
    texts = [
        f"{random_text(rng, 20)} {toxic_terms[max(n % 12 - 8, 0)]}" for n in range(600)
    ]
    grades = [(n, max(n % 12 - 8, 0)) for n in range(600)] + [
        (9, 0),
        (None, 3),
        (0, None),
        (1, -1),
    ]
    model = toxicity.fit_severity(
        make_documents(spark, texts), from_rows(spark, grades, GRADES_SCHEMA)
    )
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()

    unseen_texts = [
        f"{random_text(rng, 20_000)} {word.upper()}!" for word in toxic_terms
    ] + [None, ""]
    docs = make_documents(spark, unseen_texts).withColumn("toxic", lit("own"))
    predictions = [
        row[1]
        for row in collect_sorted(
            docs.select("doc_id", toxicity.score_severity("text", model))
        )
    ]
    assert [pred.grade for pred in predictions] == [0, 1, 2, 3, 0, 0]
    assert [pred.expected for pred in predictions] == pytest.approx(
        [0, 1, 2, 3, 0, 0], abs=0.1
    )
    non_toxic_df = toxicity.drop_toxic(docs.union(docs), model)
    assert collect_sorted(non_toxic_df) == [
        (n, unseen_texts[n], "own") for n in (0, 0, 4, 4, 5, 5)
    ]


def test_held_out_precision_and_recall(spark, tables_root):
    data_dir = os.path.join(tables_root, "sf0.1")
    docs, labels = (
        queries.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_severity_from_flags(docs, labels.where("doc_id % 4 > 0"))
    held_out_df = docs.join(labels.where("doc_id % 4 = 0"), "doc_id")
    confusion_df = held_out_df.groupBy(
        "toxic", toxicity.score_severity("text", model)["toxic"]
    ).count()
    confusion = {(label, pred): count for label, pred, count in confusion_df.collect()}
    assert len(model.thresholds) == 2
    assert (
        confusion[1, True] / (confusion[1, True] + confusion.get((1, False), 0)) >= 0.85
    )
    assert (
        confusion[1, True] / (confusion[1, True] + confusion.get((0, True), 0)) >= 0.9
    )


@pytest.mark.parametrize("texts, flags", [([], []), (["a", "b"], [(0, 0), (1, None)])])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, texts, flags):
    labels = from_rows(spark, flags, "doc_id long, toxic int")
    model = toxicity.fit_severity_from_flags(make_documents(spark, texts), labels)
    scored_df = make_documents(spark, ["a"]).select(
        toxicity.score_severity("text", model)
    )
    assert scored_df.first()[0] == (0.0, 0, 0.0, False)
