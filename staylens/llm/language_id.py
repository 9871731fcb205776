"""Language of each word by a linear-chain conditional random field.

Every word has weights for its lexicon entry, its first and last letters and the
three-letter strings inside it; learned transitions tie neighbours together, so a word
that several languages share takes the language around it, and code-switched text
changes language where its words do. Forward-backward gives each word's probability
of each language; a document's language is the one with the largest share.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.words import Segment, mix, segments

_BITS = 17
#: Words of one lane of the chain, and those around it that its ends can depend on.
_LANE, _AROUND = 64, 12


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: Segment) -> np.ndarray:
    """(word, feature) slots in the weight table."""
    data = np.concatenate([words.data, np.zeros(1, np.uint8)]).astype(np.uint64)
    last = len(data) - 1

    def letters(first: np.ndarray, count: int, kind: int) -> np.ndarray:
        code = np.full(len(first), kind, np.uint64)
        for i in range(count):
            at = first + i
            code = code << np.uint64(8) | data[np.where((at >= words.starts) & (at < words.ends), at, last)]
        return code

    a, z = words.starts, words.ends
    codes = [words.hashes, letters(a, 2, 1), letters(a, 3, 2), letters(z - 2, 2, 3), letters(z - 3, 3, 4)]
    codes += [letters(a + i, 3, 5) for i in (1, 2, 3)]
    return np.stack([(mix(c) >> np.uint64(64 - _BITS)).astype(np.int32) for c in codes], axis=1)


def forward_backward(scores: np.ndarray, valid: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(probability of each label, forward and backward messages) for lanes of words.

    ``scores``: (word, lane, label); where ``valid`` is false the message passes unchanged.
    """
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    emit[~valid] = 1
    step = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    message = np.full(emit.shape[1:], 1 / emit.shape[2], emit.dtype)
    for t in range(len(emit)):
        moved = message @ step if t else message
        message = np.where(valid[t][:, None], moved * emit[t], message)
        message = message / message.sum(axis=1, keepdims=True)
        forward[t] = message
    message = backward[-1]
    for t in range(len(emit) - 1, 0, -1):
        moved = (message * emit[t]) @ step.T
        message = np.where(valid[t][:, None], moved, message)
        message = message / message.sum(axis=1, keepdims=True)
        backward[t - 1] = message
    chance = forward * backward
    return chance / chance.sum(axis=2, keepdims=True), forward, backward


def train(features: list[np.ndarray], labels: list[int], languages: list[str], epochs: int = 4, seed: int = 7) -> LanguageModel:
    """Fit weights and transitions by stochastic gradients of the log-likelihood.

    Half lanes of passages are paired at random, so about half of the lanes switch
    between two passages and the transitions are learned from both kinds.
    """
    half, count = _LANE // 2, len(languages)
    pieces = [(f[i : i + half], y) for f, y in zip(features, labels) for i in range(0, len(f) - half + 1, half)]
    short = [(np.resize(f, (half, f.shape[1])), y) for f, y in zip(features, labels) if 0 < len(f) < half]
    pieces += short
    weights = np.zeros((1 << _BITS, count), np.float32)
    transitions = np.eye(count, dtype=np.float32)
    if not pieces or count < 2:
        return LanguageModel(languages, weights, transitions)
    slots, known = np.stack([p[0] for p in pieces]), np.array([p[1] for p in pieces])
    random = np.random.default_rng(seed)
    power, turn = np.full_like(weights, 1e-2), np.full_like(transitions, 1.0)
    valid_of = {}
    for _ in range(epochs):
        order = np.arange(len(pieces) // 2 * 2) if len(pieces) > 1 else np.zeros(2, int)
        pairs = order.reshape(-1, 2)
        mixed = random.random(len(pairs)) < 0.5
        swapped = pairs[mixed, 1]
        pairs[mixed, 1] = random.permutation(swapped)
        for chosen in np.array_split(random.permutation(len(pairs)), max(1, len(pairs) // 128)):
            lanes = slots[pairs[chosen]].reshape(len(chosen), _LANE, -1).swapaxes(0, 1)
            truth = np.repeat(known[pairs[chosen]], half, axis=1).T
            valid = valid_of.setdefault(len(chosen), np.ones((_LANE, len(chosen)), bool))
            scores = weights[lanes].sum(axis=2)
            chance, forward, backward = forward_backward(scores, valid, transitions)
            error = chance
            np.put_along_axis(error, truth[:, :, None], np.take_along_axis(error, truth[:, :, None], 2) - 1, 2)
            error /= len(chosen)
            used, place = np.unique(lanes, return_inverse=True)
            per_word = np.repeat(error.reshape(-1, count), lanes.shape[2], axis=0)
            slope = np.stack([np.bincount(place.reshape(-1), per_word[:, y], len(used)) for y in range(count)], axis=1).astype(np.float32)
            power[used] += slope**2
            weights[used] -= 0.3 * slope / np.sqrt(power[used])
            emit = np.exp(scores - scores.max(axis=2, keepdims=True))
            both = forward[:-1, :, :, None] * np.exp(transitions) * (backward[1:] * emit[1:])[:, :, None, :]
            both /= both.sum(axis=(2, 3), keepdims=True)
            slope = both.sum(axis=(0, 1)) - np.bincount((truth[:-1] * count + truth[1:]).reshape(-1), minlength=count * count).reshape(count, count)
            slope = (slope / len(chosen)).astype(np.float32)
            turn += slope**2
            transitions = transitions - 0.3 * slope / np.sqrt(turn)
    return LanguageModel(languages, weights, transitions)


def language_shares(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """(row, language) mean probability over the words of each text; zeros without words.

    Long documents are cut into lanes of words that see the words around them, so
    memory and time do not depend on the length of a chain.
    """
    count = len(model.languages)
    total = np.zeros((len(texts), count))
    for words in segments(texts, 1 << 19):
        if not len(words.rows):
            continue
        scores = np.zeros((len(words.rows), count), np.float32)
        for slot in word_features(words).T:
            scores += model.weights[slot]
        row_start = np.searchsorted(words.rows, words.rows)
        number = np.arange(len(words.rows))
        first = number[(number - row_start) % _LANE == 0]
        span = first[None, :] - _AROUND + np.arange(_LANE + 2 * _AROUND)[:, None]
        inside = (span >= 0) & (span < len(number))
        span = np.clip(span, 0, len(number) - 1)
        valid = inside & (words.rows[span] == words.rows[first])
        chance, _, _ = forward_backward(scores[span], valid, model.transitions)
        own = (valid[_AROUND:-_AROUND, :, None] * chance[_AROUND:-_AROUND]).sum(axis=0)
        for y in range(count):
            total[:, y] += np.bincount(words.rows[first], own[:, y], len(texts))
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def fit_languages(docs: DataFrame, learn_from: Column, per_language: int = 600) -> LanguageModel:
    """A model of the languages in ``docs.lang``, learned from rows where ``learn_from`` holds.

    The training sample is bounded: ``per_language`` whole texts of each language, chosen by
    a hash of id and text. Rows without text or lang teach nothing.
    """
    draw = F.xxhash64("doc_id", "text", F.lit("sample"))
    labelled = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Draws are even over all 64-bit numbers, so the first ones of a language lie below a
    # level that its size gives: the rows to rank stay few however large the table is.
    low = F.lit(False)
    for lang, rows in labelled.groupBy("lang").count().collect():
        low |= (F.col("lang") == lang) & (draw / 2.0**64 + 0.5 <= 4 * per_language / rows)
    sample = labelled.where(low).select("lang", draw.alias("draw"), "text")
    ranked = sample.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")))
    rows = ranked.where(F.col("n") <= per_language).select("lang", "text").toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    languages = sorted(set(rows.column("lang").to_pylist()))
    found, texts = [], rows.column("text").combine_chunks()
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    labels = [languages.index(y) for y in rows.column("lang").to_pylist()]
    parts = [(s.rows, word_features(s)) for s in segments(texts)]
    if parts:
        row, slots = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        found = np.split(slots, np.searchsorted(row, np.arange(1, len(texts))))
    return train(found, labels, languages)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, lang_score and lang_shares (share of the words by language).

    ``und`` with score 0 where the text is null or has no letter, or the model knows no
    language. Repeated rows are each labelled. Other columns stay, but for those named
    like the new ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = {"lang_pred": pa.string(), "lang_score": pa.float64(), "lang_shares": pa.map_(pa.string(), pa.float64())}

    # Only texts go to Python, and only the labels come back.
    @F.arrow_udf("lang_pred string, lang_score double, lang_shares map<string,double>")
    def label(texts: pa.Array, worded: pa.Array) -> pa.Array:
        names = shared.value.languages
        shares = language_shares(texts, shared.value) if names else np.zeros((len(texts), 1))
        known = worded.fill_null(False).to_numpy(zero_copy_only=False) & (shares.max(axis=1) > 0)
        score = np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)
        best = [names[b] if k else "und" for b, k in zip(shares.argmax(axis=1), known)]
        lists = [[(n, float(s)) for n, s in zip(names, row)] if k else [] for row, k in zip(shares, known)]
        return pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip((best, score, lists), kinds.values())], names=list(kinds))

    docs = docs.drop(*kinds)
    # Spark copies a deterministic function into each filter on its result and would run the
    # model again there, in workers of their own.
    found = label.asNondeterministic()("text", F.col("text").rlike(r"\p{L}"))
    columns = docs.columns
    at = next(name for name in ("found", *(f"found_{i}" for i in range(len(columns) + 1))) if name not in columns)
    return docs.withColumn(at, found).select(*columns, f"{at}.*")
