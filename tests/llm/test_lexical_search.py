"""Lexical search against scores computed document by document. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from staylens.llm import lexical_search
from staylens.llm.lexical_search import best_documents

WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs: list[tuple], items: dict, k: int = 10) -> dict:
    found = [(i, Counter(words_of(t))) for i, t in docs]
    count, total = sum(bool(words) for _, words in found), sum(words.total() for _, words in found)
    holders = Counter(w for _, words in found for w in words)
    result = {}
    for item, text in items.items():
        scores = []
        for doc_id, words in found:
            score = 0
            for word in words_of(text):
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holders[word] + 1)))
                if words[word]:
                    score += weight * (10**9 * words[word] // (1000 * words[word] + 8 * (25 + 75 * words.total() * count // total)))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:k], 1):
            result[item, rank] = doc_id, -score
    return result


@pytest.mark.parametrize("bundle_items, files", [(256, 1), (2, 4)])
def test_best_documents_are_those_of_a_full_ranking(spark, monkeypatch, bundle_items, files):
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", bundle_items)
    source = random.Random(2)
    vocabulary = ["the", "of", "É"] * 60 + [f"w{i}" for i in range(300)] + ["naïve", "中文", "X1"]
    docs = [(i, ", ".join(source.choices(vocabulary, k=source.choice([0, 1, 5, 40])))) for i in range(600)]
    docs += [(None, "w1 w2 THE"), (900, None), (901, "the " * 5000), *[(i, "w7 w8") for i in range(1000, 1030)]]
    items = {i: " ".join(source.choices(vocabulary, k=12)) for i in range(9)} | {20: None, 21: "...", 22: "unknown", 23: "w7 w7 w8", 24: "the", None: "w2"}
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item string, score int").repartition(files)
    asked = spark.createDataFrame([(i, t, 0) for i, t in [*items.items(), *items.items()]], "item_id long, text string, doc_id int")
    rows = best_documents(documents, asked).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows} == ranking(docs, items)
    assert len(rows) == len(ranking(docs, items))


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    some = spark.createDataFrame([(1, "a b")], docs)
    assert best_documents(some, spark.createDataFrame([], items)).count() == 0
    assert best_documents(spark.createDataFrame([], docs), some.withColumnRenamed("doc_id", "item_id")).count() == 0
