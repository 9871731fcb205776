"""Probabilities of the language chain. All texts are made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from staylens.llm.language_id import LanguageModel, fit_languages, forward_backward, identify_languages, language_shares, word_features
from staylens.llm.words import segments

SYLLABLES = {"x": "ba be bi bo bu".split(), "y": "ka ke ki bo bu".split(), "z": "la ke ti bo mu".split()}


def prose(source: random.Random, language: str, count: int) -> str:
    return " ".join("".join(source.choices(SYLLABLES[language], k=source.randint(1, 3))) for _ in range(count))


def test_chances_equal_those_over_all_label_sequences():
    source = np.random.default_rng(5)
    scores, transitions = source.normal(size=(5, 1, 3)), source.normal(size=(3, 3))
    want = np.zeros((5, 3))
    for labels in itertools.product(range(3), repeat=5):
        weight = np.exp(sum(scores[t, 0, y] for t, y in enumerate(labels)) + sum(transitions[a, b] for a, b in zip(labels, labels[1:])))
        want[range(5), labels] += weight
    chance, _, _ = forward_backward(scores, np.ones((5, 1), bool), transitions)
    assert np.allclose(chance[:, 0], want / want.sum(axis=1, keepdims=True))


def test_long_texts_are_labelled_as_one_chain(spark):
    """Rows without an id or with one id teach too, and columns may have any name."""
    source = random.Random(3)
    rows = [(source.choice([None, 7]), prose(source, y, 60), y, 1) for y in "xyz" for _ in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found int")
    model = fit_languages(docs, F.lit(True))
    assert model.languages == ["x", "y", "z"]
    switched = " ".join(prose(source, source.choice("xyz"), source.randint(1, 40)) for _ in range(120))
    whole = next(segments(pa.array([switched])))
    scores = model.weights[word_features(whole)].sum(axis=1)[:, None]
    chance, _, _ = forward_backward(scores, np.ones(scores.shape[:2], bool), model.transitions)
    assert np.abs(language_shares(pa.array([switched]), model)[0] - chance[:, 0].mean(axis=0)).max() < 1e-3
    found = identify_languages(docs, model)
    assert found.where("lang_pred = lang").count() > 0.95 * len(rows) and "found" in found.columns


def test_a_filter_on_labels_does_not_label_twice(spark):
    model = LanguageModel(["x", "y"], np.zeros((1 << 17, 2), np.float32), np.eye(2, dtype=np.float32))
    docs = spark.createDataFrame([(1, "ba be"), (2, None), (3, "12")], "doc_id long, text string")
    found = identify_languages(docs, model).where("lang_score >= 0.5 or lang_pred = 'und'")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "x", 2: "und", 3: "und"}
