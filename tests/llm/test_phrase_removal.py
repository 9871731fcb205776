"""Removal of repeated phrases against a comparison of all of them. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from staylens.llm.phrase_removal import cores, remove_phrases

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def kept_words(texts: list[tuple]) -> list[tuple]:
    """(id, words, removed, kept) of each text."""
    split = [(i if i is not None else 1 << 62, WORD.findall(t or "")) for i, t in texts]
    first: dict = {}
    for i, words in split:
        for p in range(len(words) - 12):
            phrase = tuple(words[p : p + 13])
            first[phrase] = min(i, first.get(phrase, i))
    result = []
    for (i, words), (doc_id, _) in zip(split, texts):
        gone = [False] * len(words)
        for p in range(len(words) - 12):
            if first[tuple(words[p : p + 13])] < i:
                gone[p : p + 13] = [True] * 13
        result.append((doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return result


@pytest.mark.parametrize("symbols", [1, 2, 3, 50])
def test_equal_phrases_have_equal_cores(symbols):
    source = np.random.default_rng(symbols)
    phrase = source.integers(1, symbols + 1, 13)
    found = set()
    for _ in range(200):
        before, after = (source.integers(1, symbols + 1, source.integers(0, 20)) for _ in range(2))
        names = np.concatenate([before, phrase, after]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        found.add(int(cores(names, np.array([len(before)]))[0]))
    assert len(found) == 1


@pytest.mark.parametrize("block_bytes", [900, 8 << 20])
def test_repeated_phrases_are_removed_as_by_brute_force(spark, block_bytes):
    source = random.Random(6)

    def prose(count: int, vocabulary: int = 400) -> str:
        return "".join(f"w{source.randrange(vocabulary)}{source.choice([' ', ' ', '  ', chr(10)])}" for _ in range(count))

    shared = WORD.findall(prose(60))
    texts = [(i, prose(20) + " ".join(shared[(cut := source.randint(0, 40)) : cut + source.randint(10, 25)]) + "\t" + prose(9)) for i in range(40)]
    texts += [(i, "ha " * source.randint(5, 40)) for i in range(40, 50)] + [(i, prose(60, 2)) for i in range(50, 60)]
    texts += [(60, None), (61, ""), (62, " \n"), (63, "one"), (64, " ".join(shared).upper()), (65, "né 中文 😀 " * 30), (66, "né 中文 😀 " * 9)]
    texts += [(5, " ".join(shared)), (None, " ".join(shared)), (None, "no id " * 20), (70, "a b " * 3000), (71, "a b " * 2000), texts[3]]
    source.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in texts], "doc_id long, text string, kept string, block int")
    rows = remove_phrases(docs, block_bytes).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, kept_words(texts)))


def test_no_documents(spark):
    assert remove_phrases(spark.createDataFrame([], "doc_id long, text string")).count() == 0
