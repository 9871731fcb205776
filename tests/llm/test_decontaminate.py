"""Benchmark passages in documents, against a comparison of every alignment."""

from __future__ import annotations

import random
import time

import pyarrow as pa
import pytest

from staylens.llm import decontaminate
from staylens.llm.decontaminate import index_items, overlaps


def every_stretch(text: list, item: list, percent: int = 80, least: int = 8) -> tuple | None:
    """(first word, words, agreeing words) by trying each stretch of each alignment."""
    best = None
    for shift in range(-len(item), len(text) + 1):
        same = [0 <= p - shift < len(item) and text[p] == item[p - shift] for p in range(len(text))]
        inside = [p for p in range(len(text)) if same[p]]
        for first in inside:
            for last in inside:
                agree = sum(same[first : last + 1])
                if last >= first and agree >= min(least, len(item)) and 100 * agree >= percent * (last + 1 - first):
                    best = max(best or (0, 0, 0), (last + 1 - first, -first, agree))
    return best and (-best[1], best[0], best[2])


@pytest.mark.parametrize("piece", [1 << 20, 7])
@pytest.mark.parametrize("letters", ["a", "ab", "abcdefghijklmnop"])
def test_overlaps_equal_every_alignment(monkeypatch, letters, piece):
    monkeypatch.setattr(decontaminate, "_PIECE", piece)
    source = random.Random(len(letters))
    items = [[source.choice(letters) for _ in range(n)] for n in (1, 2, 3, 4, 5, 9, 14, 20, 20)]
    texts = [[source.choice(letters) for _ in range(source.randrange(25))] for _ in range(12)]
    # Copies with some words replaced, so that long stretches occur among many letters too.
    texts += [["x", *(source.choice(letters) if source.random() < 0.15 else w for w in item), "y"] for item in items]
    block = index_items(list(range(len(items))), [" ".join(i) for i in items])
    got = {(r, i): tuple(found) for r, i, *found in overlaps(pa.array([" ".join(t) for t in texts]), block, 80, 8)}
    want = {(r, i): every_stretch(t, item) for r, t in enumerate(texts) for i, item in enumerate(items)}
    assert got == {pair: found for pair, found in want.items() if found}


def test_many_equal_words_against_a_long_item():
    block = index_items([1, 2], [" ".join(["spam"] * 1000), " ".join(["spam", "ham"] * 500)])
    began = time.monotonic()
    texts = pa.array([" ".join(["spam"] * 200_000), None, "", " ".join(["x", *["ham", "spam"] * 50_000])])
    assert sorted(overlaps(texts, block, 80, 8)) == [(0, 0, 0, 1000, 1000), (3, 1, 2, 1000, 1000)]
    assert time.monotonic() - began < 60
