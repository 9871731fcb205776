"""Toxic passages by maximum-scoring segments of token log-odds.

A word's score is its log-odds between toxic and other documents, drawn to zero by a
Dirichlet prior in proportion to the classes, less a constant, so ordinary text scores
below zero. A linear scan finds all maximal segments of positive score. How high a
segment scores by chance in a text of its length follows an extreme-value law, fitted
to documents that are not toxic; segments beyond it are significant. A document's score
joins their evidence by a logistic curve.

Word counts are kept in a table of fixed size, by word hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.words import PUNCTUATION, small_batches, word_hashes

_BITS = 18
_SLOTS = 1 << _BITS
_PRIOR = 1.0
_COST = 1.5


class ToxicityModel(NamedTuple):
    """Score of each word slot; extreme-value scale and place; logistic coefficients."""

    scores: np.ndarray
    scale: float
    place: float
    curve: np.ndarray


def log_odds(toxic: np.ndarray, other: np.ndarray, toxic_total: float, other_total: float) -> np.ndarray:
    """Word scores from counts; a word never seen scores the constant cost."""
    share = toxic_total / max(1.0, toxic_total + other_total)
    a, b = _PRIOR * share, _PRIOR * (1 - share)
    if not a or not b:
        return np.full(len(toxic), -_COST)
    return np.log((toxic + a) / a) - np.log((other + b) / b) - _COST


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring (start, end, score) of one text, in order, in linear time."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last kept with less before
    for at in np.flatnonzero(scores > 0).tolist():
        start, before, after = at, float(sums[at]), float(sums[at + 1])
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= before:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= after:
                kept.append((start, at + 1, before, after, j))
                break
            start, before = kept[j][0], kept[j][2]
            del kept[j:]
    return [(start, end, after - before) for start, end, before, after, _ in kept]


def significant_passages(scores: np.ndarray, scale: float, place: float, level: float = 3.0) -> list[tuple[int, int, float]]:
    """Segments whose score, less what chance gives in a text of this length, exceeds ``level``."""
    chance = place + np.log(max(1, len(scores)))
    found = ((a, b, scale * s - chance) for a, b, s in maximal_segments(scores))
    return [f for f in found if f[2] > level]


def _evidence(passages: list[tuple[int, int, float]]) -> tuple[float, ...]:
    """Inputs of the logistic curve: constant, joint and strongest evidence, passages, any."""
    strengths = [p[2] for p in passages]
    return 1.0, min(20.0, sum(strengths)), min(10.0, max(strengths, default=0.0)), min(3.0, len(passages)), float(bool(passages))


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = word_hashes(texts, PUNCTUATION)
    return (hashes >> np.uint64(64 - _BITS)).astype(np.int32), bounds


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    curve = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(x.shape[1])
        curve += np.linalg.solve(curvature, x.T @ (y - p) - 0.05 * curve)
    return curve


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, sample: int = 8000) -> ToxicityModel:
    """A model of ``labels`` (doc_id, toxic 0 or 1), from rows where ``learn_from`` holds.

    At most ``sample`` labelled documents are used, chosen by a hash of their id. Rows
    without id or label teach nothing; of repeated labels the higher counts.
    """
    usable = labels.where(learn_from & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(sample)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", (F.col("toxic") > 0).cast("int").alias("toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            slots, bounds = _slots(batch.column("text"))
            for y, a, b in zip(batch.column("toxic").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                slot, n = np.unique(slots[a:b], return_counts=True)
                yield pa.record_batch([pa.array([y], pa.int32()), pa.array([_bytes(slot, "<i4")]), pa.array([_bytes(n, "<i4")]), pa.array([_bytes(slots[a:b], "<i4")])], names=["toxic", "slot", "n", "words"])

    rows = labelled.mapInArrow(count, "toxic int, slot binary, n binary, words binary").toArrow().to_pylist()
    counts = np.zeros((2, _SLOTS))
    for row in rows:
        counts[row["toxic"]][np.frombuffer(row["slot"], "<i4")] += np.frombuffer(row["n"], "<i4")
    totals = counts.sum(axis=1)
    scores = log_odds(counts[1], counts[0], totals[1], totals[0])

    # Each training text is scored without its own counts, as an unseen one would be.
    unseen = []
    for row in rows:
        slot, n = np.frombuffer(row["slot"], "<i4"), np.frombuffer(row["n"], "<i4")
        own = [counts[y][slot] - n * (row["toxic"] == y) for y in (0, 1)]
        table = log_odds(own[1], own[0], totals[1], totals[0])
        unseen.append(table[np.searchsorted(slot, np.frombuffer(row["words"], "<i4"))])
    truth = np.array([row["toxic"] for row in rows])
    scale, place = _extreme_values(counts[0], scores, [u for u, y in zip(unseen, truth) if not y and len(u)])
    inputs = np.array([_evidence(significant_passages(u, scale, place)) for u in unseen]).reshape(-1, 5)
    curve = _logistic(inputs, truth) if 0 < truth.sum() < len(truth) else np.array([-5.0, 0.0, 0.0, 0.0, 0.0])
    return ToxicityModel(scores.astype(np.float32), scale, place, curve)


def _bytes(array: np.ndarray, kind: str) -> bytes:
    return array.astype(kind).tobytes()


def _extreme_values(background: np.ndarray, scores: np.ndarray, texts: list[np.ndarray]) -> tuple[float, float]:
    """(scale, place): scale * best score - log(words) - place is a standard Gumbel value by chance.

    The scale is where the mean of exp(scale * score) over ordinary words is one.
    """
    if not texts or not background.sum():
        return 1.0, 0.0
    share = background / background.sum()
    low, high = 0.0, 8.0
    for _ in range(50):
        scale = (low + high) / 2
        low, high = (scale, high) if share @ np.exp(scale * np.minimum(scores, 50 / 8)) < 1 else (low, scale)
    scale = max(low, 0.05)
    best = [scale * max((s for _, _, s in maximal_segments(t)), default=0.0) - np.log(len(t)) for t in texts]
    return scale, float(np.median(best) + np.log(np.log(2)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, passages) for every row of ``docs``.

    ``score`` is from 0 to 1; ``passages`` lists the significant ones as first word,
    number of words and evidence. Null and empty texts have none and get the score of
    a text without toxic passages. Repeated rows are each scored; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("evidence", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, scale, place, curve = shared.value
        for batch in small_batches(batches, "text"):
            slots, bounds = _slots(batch.column("text"))
            words = scores[slots].astype(np.float64)
            found = [significant_passages(words[a:b], scale, place) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            chance = 1 / (1 + np.exp(-np.clip(np.array([_evidence(f) for f in found]) @ curve, -30, 30)))
            lists = [[{"first_word": a, "n_words": b - a, "evidence": e} for a, b, e in f] for f in found]
            yield pa.record_batch([batch.column("doc_id"), pa.array(chance, pa.float64()), pa.array(lists, pa.list_(passage))], names=["doc_id", "score", "passages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, passages array<struct<first_word: long, n_words: long, evidence: double>>")
