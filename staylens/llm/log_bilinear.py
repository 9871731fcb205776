"""A log-bilinear language model over whole documents, beside exact word counts.

The model predicts a vector for the next word as a sum of linear maps of the words
before it; products with the output vectors, normalised over all outputs, give the
probabilities. Outputs are the most frequent words, the end of a text, and classes of
the other words by their last letters. A second softmax tells the words of a class
apart: words that are frequent enough have vectors of their own, both as context and as
output, and their number grows with the root of the training tokens. The rest of a class
has one output and the probability of smoothed counts, with one place for any word not
seen in training, so the probabilities of all words sum to one.

Vectors of the first level are trained by noise-contrastive estimation: tell each word
from noise drawn from the unigram distribution; those within classes by the likelihood. Every part of the training text trains a copy, from a
common start; the model is the copies' mean by number of words.

Word counts are exact for any vocabulary: each block of documents sends its distinct
words to buckets, which add them up and answer each block with the totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.blocks import in_blocks
from staylens.llm.words import mix, segments, small_batches
from staylens.session import cut_lineage

FREQUENT = 127
CLASSES = 128
OUTPUTS = FREQUENT + 1 + CLASSES
CONTEXT = 4
SIZE = 16
NOISE = 24
BATCH = 16384
SCORED = 1 << 17
RATE = 0.05
_CLASS_MASK = np.uint64(CLASSES - 1)
#: The end of a text as a word; no word hash is made of it in practice.
END = mix(np.array([0x656E64], np.uint64))[0] & ~_CLASS_MASK
_CODE_BITS = 16
#: A word has vectors of its own from this part of the root of all training tokens on.
ROOT_PART = 1 / 16
_SLICE = 1 << 17


class Counts(NamedTuple):
    """Training totals: tokens, distinct tokens, the frequent words and their counts, and
    tokens and distinct words of each class of the other words. ``words`` are those of the
    classes with vectors of their own; ``rest_tokens`` and ``rest_words`` leave them out."""

    tokens: int
    distinct: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    class_tokens: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray
    rest_tokens: np.ndarray
    rest_words: np.ndarray

    def output_share(self) -> np.ndarray:
        """Smoothed unigram probability of each output."""
        count = np.zeros(OUTPUTS)
        count[: len(self.frequent)] = self.frequent_counts
        count[FREQUENT + 1 :] = self.class_tokens
        return (count + 0.5) / (count.sum() + 0.5 * OUTPUTS)


def text_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(keys of all tokens, bounds of each text); each text ends in END.

    The lowest bits of a word's key are its class: a hash of its last three bytes.
    """
    keys, rows = [], []
    for words in segments(texts):
        data = np.concatenate([words.data, np.zeros(3, np.uint8)]).astype(np.uint64)
        tail = np.zeros(len(words.ends), np.uint64)
        for back in (1, 2, 3):
            tail = tail << np.uint64(8) | np.where(words.ends - back >= words.starts, data[words.ends - back], 0)
        keys.append(words.hashes & ~_CLASS_MASK | mix(tail) & _CLASS_MASK)
        rows.append(words.rows)
    keys, rows = (np.concatenate([*x, np.zeros(0, kind)]) for x, kind in ((keys, np.uint64), (rows, np.int64)))
    ends = np.searchsorted(rows, np.arange(len(texts)), side="right")
    return np.insert(keys, ends, END), np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])


class Outputs:
    """Output number of each token key."""

    def __init__(self, frequent: np.ndarray):
        self.slot = np.full(1 << _CODE_BITS, -1, np.int16)
        self.frequent = np.concatenate([frequent, np.zeros(1, np.uint64)])
        self.extra = []
        for number, key in enumerate(frequent.tolist()):
            code = key >> (64 - _CODE_BITS)
            if self.slot[code] < 0:
                self.slot[code] = number
            else:
                self.extra.append((np.uint64(key), number))

    def of(self, keys: np.ndarray) -> np.ndarray:
        found = self.slot[keys >> np.uint64(64 - _CODE_BITS)]
        out = np.where(self.frequent[found] == keys, found, FREQUENT + 1 + (keys & _CLASS_MASK).astype(np.int16))
        for key, number in self.extra:
            out[keys == key] = number
        return out


class Words:
    """Rows of the words of each class; the last row of a class is for its words without vectors."""

    def __init__(self, words: np.ndarray):
        words = words[np.lexsort((words, words & _CLASS_MASK))]
        group = (words & _CLASS_MASK).astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(group, minlength=CLASSES) + 1)])
        self.none = int(self.first[-1])
        left = np.arange(len(words)) + group
        self.keys = np.zeros(self.none + 1, np.uint64)
        self.keys[left] = words
        self.bits = max(12, len(words).bit_length() + 4)
        self.tables = []
        while len(left):  # words that share a place of one table go to the next
            code = self._code(self.keys[left], len(self.tables))
            table = np.full(1 << self.bits, self.none, np.int32)
            table[code] = left
            self.tables.append(table)
            left = left[table[code] != left]

    def _code(self, keys: np.ndarray, number: int) -> np.ndarray:
        return keys * np.uint64(0x9E3779B97F4A7C15 + 2 * number * 0x632BE59BD9B4E019 & (1 << 64) - 1) >> np.uint64(64 - self.bits)

    def of(self, keys: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        """Row of each token; ``none`` for tokens with an output of their own."""
        group = outputs.astype(np.int64) - FREQUENT
        rows = np.where(group > 0, self.first[np.maximum(group, 0)] - 1, self.none)
        for number, table in enumerate(self.tables):
            found = table[self._code(keys, number)]
            rows = np.where((self.keys[found] == keys) & (found < self.none), found, rows)
        return rows

    def bias(self, counts: Counts) -> np.ndarray:
        """Log of the smoothed count of each row."""
        rows = np.zeros(self.none)
        rows[self.first[1:] - 1] = counts.rest_tokens
        rows[self.of(counts.words, FREQUENT + 1 + (counts.words & _CLASS_MASK).astype(np.int64))] = counts.word_counts
        return np.log(rows + 0.5).astype(np.float32)


class Model(NamedTuple):
    """``context``: (place, unit, vector) maps of the words before, where a unit is an output,
    or a row of ``Words`` after those; ``out`` and ``bias`` by output; the others by row."""

    context: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    word_out: np.ndarray
    word_bias: np.ndarray

    def no_power(self) -> Model:
        """Sums of squared slopes before any training."""
        return Model(*(np.full(x.shape[:-1] if vectors else x.shape, level, np.float32) for x, vectors, level in zip(self, (1, 1, 0, 1, 0), (1e-2, 1e-2, 1, 1e-2, 1))))


def new_model(share: np.ndarray, seed: int = 11, word_bias: np.ndarray = np.zeros(0, np.float32)) -> Model:
    random = np.random.default_rng(seed)
    shapes = (CONTEXT, OUTPUTS + 1 + len(word_bias), SIZE), (OUTPUTS, SIZE), (len(word_bias), SIZE)
    context, out, word_out = ((random.standard_normal(shape) * 0.1).astype(np.float32) for shape in shapes)
    return Model(context, out, np.log(share).astype(np.float32), word_out, word_bias.copy())


def contexts(units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(place, token) units of the tokens before each; ``OUTPUTS`` before a text's start."""
    start = np.repeat(bounds[:-1], np.diff(bounds))
    at = np.arange(len(units))
    return np.stack([np.where(at - i >= start, units[np.maximum(at - i, 0)], units.dtype.type(OUTPUTS)) for i in range(1, CONTEXT + 1)])


class Tokens(NamedTuple):
    """Outputs and rows of tokens, and units of those before each."""

    words: np.ndarray
    rows: np.ndarray
    before: np.ndarray

    def part(self, begin: int, size: int) -> Tokens:
        return Tokens(*(x[..., begin : begin + size] for x in self))


def growth(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(exponentials of ``scores``, in place, sum of each row); a row too high or low for them is moved first."""
    if max(scores.max(initial=0), -scores.min(initial=0)) > 80:
        scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    return scores, scores @ np.ones(scores.shape[1], scores.dtype)


def with_bias(vectors: np.ndarray, bias: np.ndarray | float = 1.0) -> np.ndarray:
    """``vectors`` with one more component, so that products of two such include the bias."""
    wide = np.empty((len(vectors), SIZE + 1), np.float32)
    wide[:, :SIZE], wide[:, SIZE] = vectors, bias
    return wide


class ByClass:
    """The tokens of a batch that have a class, sorted by row: ``order`` in the batch, ``rows``, ``vector``."""

    def __init__(self, first: np.ndarray, vector: np.ndarray, rows: np.ndarray):
        inside = np.flatnonzero(rows < first[-1])
        self.order = inside[np.argsort(rows[inside], kind="stable")]
        self.first, self.rows, self.vector = first, rows[self.order], with_bias(vector[self.order])

    def growth(self, model: Model) -> Iterator[tuple[slice, np.ndarray, slice, np.ndarray, np.ndarray]]:
        """(tokens, their places in the class, its rows, ``growth`` of each of them) class by class."""
        ends, bounds = np.searchsorted(self.rows, self.first.astype(self.rows.dtype)).tolist(), self.first.tolist()
        word_out = with_bias(model.word_out, model.word_bias)
        for c in range(len(bounds) - 1):
            own = slice(bounds[c], bounds[c + 1])
            size = own.stop - own.start
            most = max(1, (1 << 22) // size)
            for begin in range(ends[c], ends[c + 1], most) if size > 1 else ():
                part = slice(begin, min(begin + most, ends[c + 1]))
                yield part, self.rows[part] - own.start, own, *growth(self.vector[part] @ word_out[own].T)


def climb(values: np.ndarray, slope: np.ndarray, power: np.ndarray, rows=slice(None), most: float = 4.0) -> None:
    """Move ``rows`` of ``values`` along ``slope``, less the more they have moved; ``power`` is
    the sum of squares so far. Bounds keep a text of one repeated word from blowing them up."""
    total = power[rows] + (slope**2 if slope.ndim == power.ndim else np.einsum("ij,ij->i", slope, slope) / slope.shape[1])
    power[rows] = total
    step = RATE * slope / np.sqrt(total if slope.ndim == power.ndim else total[..., None])
    values[rows] = np.clip(values[rows] + step, -most, most)


def sum_rows(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct rows, sum of the values of each); ``columns`` has the values by component."""
    rows = rows.astype(np.intp)
    used = np.flatnonzero(np.bincount(rows))
    place = np.zeros(used[-1] + 1, np.intp)
    place[used] = np.arange(len(used))
    rows = place[rows]
    return used, np.stack([np.bincount(rows, values) for values in columns], axis=1).astype(np.float32)


def train(model: Model, tokens: Tokens, first: np.ndarray, share: np.ndarray, random: np.random.Generator, power: Model, size: int = BATCH) -> None:
    """One pass over ``tokens``, which changes ``model``; each batch shares its noise words."""
    noise_level = np.log(NOISE * share).astype(np.float32)
    for begin in range(0, len(tokens.words), size):
        word, row, before = tokens.part(begin, size)
        noise = random.choice(OUTPUTS, NOISE, p=share)
        vector = sum(model.context[i].take(before[i], axis=0) for i in range(CONTEXT))
        own, other, level = model.out[word], model.out[noise], model.bias - noise_level
        miss = 1 / (1 + np.exp(np.clip(np.einsum("ij,ij->i", vector, own) + level[word], -30, 30)))
        taken = 1 / (1 + np.exp(-np.clip(vector @ other.T + level[noise], -30, 30)))
        pull = miss[:, None] * own - taken @ other
        slope = np.zeros((len(model.word_out), SIZE + 1), np.float32)
        inner = ByClass(first, vector, row)
        inner_pull = np.zeros((len(inner.order), SIZE), np.float32)
        for part, place, own_rows, grown, total in inner.growth(model):
            # Less its sum in the place of the right word, each row is the error times minus that sum.
            grown[np.arange(len(total)), place] -= total
            scale = -1 / total
            inner_pull[part] = (grown @ model.word_out[own_rows]) * scale[:, None]
            slope[own_rows] += grown.T @ (inner.vector[part] * scale[:, None])
        pull[inner.order] += inner_pull
        climb(model.word_out, slope[:, :SIZE], power.word_out)
        climb(model.word_bias, slope[:, SIZE], power.word_bias, most=30.0)
        slope = np.zeros_like(model.out)
        used, total = sum_rows(word, np.ascontiguousarray((miss[:, None] * vector).T, np.float64))
        slope[used] = total
        np.subtract.at(slope, noise, taken.T @ vector)
        push = np.bincount(word, miss, OUTPUTS) - np.bincount(noise, taken.sum(axis=0), OUTPUTS)
        climb(model.out, slope, power.out)
        climb(model.bias, push.astype(np.float32), power.bias, most=30.0)
        pulls = np.ascontiguousarray(pull.T, np.float64)
        for i in range(CONTEXT):
            used, total = sum_rows(before[i], pulls)
            climb(model.context[i], total, power.context[i], used)


def log_probabilities(model: Model, tokens: Tokens, first: np.ndarray) -> np.ndarray:
    """Natural log-probability of each token: that of its output, normalised over all
    outputs, and of its row within the class."""
    result, out = np.empty(len(tokens.words)), with_bias(model.out, model.bias).T
    for begin in range(0, len(tokens.words), SCORED):
        word, row, before = tokens.part(begin, SCORED)
        vector = sum(model.context[i].take(before[i], axis=0) for i in range(CONTEXT))
        for at in range(0, len(word), 512):
            own = word[at : at + 512]
            grown, total = growth(with_bias(vector[at : at + 512]) @ out)
            result[begin + at : begin + at + len(own)] = np.log(np.maximum(grown[np.arange(len(own)), own] / total, 1e-37))
        inner = ByClass(first, vector, row)
        for part, place, _, grown, total in inner.growth(model):
            result[begin + inner.order[part]] += np.log(np.maximum(grown[np.arange(len(total)), place] / total, 1e-30))
    return result


def _raw(array: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(array, kind).tobytes()


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys, their sums, place of each key among the distinct)."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64), place


def count_words(docs: DataFrame, blocks: int) -> tuple[DataFrame, Counts]:
    """(block, bucket, counts in training of the block's distinct words, sorted; corpus totals).

    ``docs`` has doc_id, text, train and block.
    """

    def list_words(table: pa.Table) -> pa.Table:
        keys, bounds = text_keys(table.column("text").combine_chunks())
        train = np.repeat(table.column("train").to_numpy(), np.diff(bounds))
        distinct, sums, _ = _sum_by_key(keys, train)
        ends = np.searchsorted(_bucket(distinct, blocks), np.arange(blocks + 1))
        full = np.flatnonzero(np.diff(ends))
        return pa.table({
            "bucket": pa.array(full, pa.int32()),
            "block": pa.array([table.column("block")[0].as_py()] * len(full), pa.int32()),
            "words": pa.array([_raw(distinct[ends[b] : ends[b + 1]], "<u8") for b in full], pa.binary()),
            "counts": pa.array([_raw(sums[ends[b] : ends[b + 1]], "<u4") for b in full], pa.binary()),
        })

    def add_up(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(w, "<u8") for w in table.column("words").to_pylist()]
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), "<u4")
        distinct, sums, place = _sum_by_key(np.concatenate(lists), counts)
        answers = np.split(sums[place], np.cumsum([len(x) for x in lists])[:-1])
        seen = sums > 0
        distinct, sums = distinct[seen], sums[seen]
        best = np.argsort(-sums, kind="stable")[: FREQUENT + 1]
        often = sums > 1
        group = (distinct & _CLASS_MASK).astype(np.int64)
        totals = np.concatenate([np.bincount(group, sums, CLASSES), np.bincount(group, minlength=CLASSES)])
        return pa.table({
            "block": pa.array([*table.column("block").to_pylist(), -1], pa.int32()),
            "bucket": pa.array([table.column("bucket")[0].as_py()] * (len(lists) + 1), pa.int32()),
            "counts": pa.array([*(_raw(a, "<i8") for a in answers), _raw(totals, "<i8")], pa.binary()),
            "top": pa.array([None] * len(lists) + [_raw(distinct[best], "<u8") + _raw(sums[best], "<u8")], pa.binary()),
            "often": pa.array([None] * len(lists) + [_raw(np.stack([distinct[often], sums[often].astype(np.uint64)], axis=1), "<u8")], pa.binary()),
        })

    listed = docs.groupBy("block").applyInArrow(list_words, "bucket int, block int, words binary, counts binary")
    counted = cut_lineage(listed.groupBy("bucket").applyInArrow(add_up, "block int, bucket int, counts binary, top binary, often binary"))

    def join_totals(table: pa.Table) -> pa.Table:
        totals = sum(np.frombuffer(c, "<i8") for c in table.column("counts").to_pylist())
        tops = [np.frombuffer(t, "<u8").reshape(2, -1) for t in table.column("top").to_pylist()]
        top = np.concatenate(tops, axis=1)
        top = top[:, np.lexsort((top[0], -top[1].astype(np.int64)))[: FREQUENT + 1]]
        return pa.table({"part": pa.array([0], pa.int32()), "counts": pa.array([_raw(totals, "<i8")]), "top": pa.array([_raw(top, "<u8")])})

    schema = "part int, counts binary, top binary"
    parts = counted.where("block = -1").select((F.col("bucket") % 64).alias("part"), "counts", "top")
    row = parts.groupBy("part").applyInArrow(join_totals, schema).groupBy("part").applyInArrow(join_totals, schema).first()
    totals = np.zeros(2 * CLASSES, np.int64) if row is None else np.frombuffer(row["counts"], "<i8").copy()
    top = np.zeros((2, 0), np.uint64) if row is None else np.frombuffer(row["top"], "<u8").reshape(2, -1)
    tokens, distinct = int(totals[:CLASSES].sum()), int(totals[CLASSES:].sum())
    words, counts = top[0], top[1].astype(np.int64)
    # The end of a text always has an output of its own, the last of the frequent.
    end = counts[words == END].sum()
    others = np.flatnonzero(words != END)[:FREQUENT]
    frequent = np.concatenate([words[others], np.zeros(FREQUENT - len(others), np.uint64), [END]]).astype(np.uint64)
    frequent_counts = np.concatenate([counts[others], np.zeros(FREQUENT - len(others), np.int64), [end or 0]])
    group = (frequent & _CLASS_MASK).astype(np.int64)
    known = frequent_counts > 0
    rest_tokens = totals[:CLASSES] - np.bincount(group, frequent_counts, CLASSES).astype(np.int64)
    rest_words = totals[CLASSES:] - np.bincount(group[known], minlength=CLASSES)
    least = max(2, ROOT_PART * tokens**0.5)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column("often").to_pylist()), "<u8").reshape(-1, 2)
            yield pa.record_batch([pa.array([_raw(pairs[pairs[:, 1] >= least], "<u8")], pa.binary())], names=["often"])

    chosen = counted.where("block = -1").select("often").mapInArrow(choose, "often binary").toArrow().column("often").to_pylist()
    pairs = np.frombuffer(b"".join(chosen), "<u8").reshape(-1, 2)
    pairs = pairs[~np.isin(pairs[:, 0], frequent)]
    group = (pairs[:, 0] & _CLASS_MASK).astype(np.int64)
    left = rest_tokens - np.bincount(group, pairs[:, 1].astype(np.int64), CLASSES).astype(np.int64), rest_words - np.bincount(group, minlength=CLASSES)
    totals = Counts(tokens, distinct, frequent, frequent_counts, rest_tokens, pairs[:, 0].copy(), pairs[:, 1].astype(np.int64), *left)
    return counted.where("block >= 0").drop("top", "often"), totals


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each key; sorted keys have sorted buckets."""
    return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def numbered(keys: np.ndarray, bounds: np.ndarray, outputs: Outputs, own_words: Words) -> Tokens:
    words = outputs.of(keys)
    rows = own_words.of(keys, words)
    # Numbers of 16 bits sort fastest, and large vocabularies need more.
    kind = np.int16 if OUTPUTS + 1 + own_words.none < 1 << 15 else np.int32
    rows = rows.astype(kind)
    units = np.where(rows < own_words.none, rows + kind(OUTPUTS + 1), words).astype(kind)
    return Tokens(words, rows, contexts(units, bounds))


def fit_model(docs: DataFrame, counts: Counts, warm_up: int = 300) -> Model:
    """Train on every text of ``docs`` (doc_id, text).

    The common start is trained on ``warm_up`` texts, chosen by a hash of their id; then
    each partition trains its copy on all its texts.
    """
    share, outputs, own_words = counts.output_share(), Outputs(counts.frequent), Words(counts.words)
    first = own_words.first
    known = docs.sparkSession.sparkContext.broadcast((outputs, own_words))

    def prepared(texts: pa.Array) -> Tokens:
        return numbered(*text_keys(texts), *known.value)

    chosen = docs.orderBy(F.xxhash64("doc_id", F.lit("start")), "doc_id").limit(warm_up)
    model, random = new_model(share, word_bias=own_words.bias(counts)), np.random.default_rng(5)
    start, power = chosen.select("text").toArrow().to_batches(), model.no_power()
    for _ in range(4):
        for batch in small_batches(start, "text"):
            train(model, prepared(batch.column("text")), first, share, random, power, size=2048)
    common = docs.sparkSession.sparkContext.broadcast((model, power))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, power = (Model(*(x.copy() for x in part)) for part in common.value)
        seen, random = 0, np.random.default_rng(3)
        for batch in small_batches(batches, "text"):
            tokens = prepared(batch.column("text"))
            train(model, tokens, first, share, random, power)
            seen += len(tokens.words)
        if seen:
            flat = np.concatenate([x.reshape(-1) for x in model])
            for number, at in enumerate(range(0, len(flat), _SLICE)):
                weights = _raw(flat[at : at + _SLICE].astype(np.float64) * seen, "<f8")
                yield pa.record_batch([pa.array([number], pa.int32()), pa.array([seen % 64], pa.int32()), pa.array([seen], pa.int64()), pa.array([weights])], names=["slice", "part", "seen", "weights"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(w, "<f8") for w in table.column("weights").to_pylist())
        return pa.table({"slice": table.column("slice")[:1], "part": pa.array([0], pa.int32()), "seen": pa.array([sum(table.column("seen").to_pylist())], pa.int64()), "weights": pa.array([_raw(total, "<f8")])})

    schema = "slice int, part int, seen long, weights binary"
    copies = docs.select("text").mapInArrow(learn, schema)
    slices = copies.groupBy("slice", "part").applyInArrow(add, schema).groupBy("slice").applyInArrow(add, schema).toArrow().sort_by("slice")
    if not slices.num_rows:
        return model
    flat = np.concatenate([(np.frombuffer(w.as_buffer(), "<f8") / n.as_py()).astype(np.float32) for w, n in zip(slices.column("weights"), slices.column("seen"))])
    cuts = np.cumsum([x.size for x in model])[:-1]
    return Model(*(part.reshape(x.shape) for part, x in zip(np.split(flat, cuts), model)))


def score_documents(docs: DataFrame, learn_from: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The model and the counts come from rows where ``learn_from`` holds. Scores are log10
    probabilities of whole texts: ``base_score`` from smoothed counts of single tokens,
    ``score`` from the model. Each text ends in one end token, so a null or empty text
    has one. Repeated rows are each counted and scored; other columns are ignored.
    """
    train_on = F.coalesce(learn_from, F.lit(False))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), train_on.cast("int").alias("train"))
    placed, blocks = in_blocks(rows)
    answers, counts = count_words(placed, blocks)
    model = fit_model(rows.where("train = 1").select("doc_id", "text"), counts)
    shared = docs.sparkSession.sparkContext.broadcast((counts, model, Outputs(counts.frequent), Words(counts.words)))

    def score(table: pa.Table, told: pa.Table) -> pa.Table:
        counts, model, outputs, own_words = shared.value
        keys, bounds = text_keys(table.column("text").combine_chunks())
        told = told.sort_by("bucket")
        distinct, place = np.unique(keys, return_inverse=True)
        count = np.frombuffer(b"".join(told.column("counts").to_pylist()), "<i8")[place]
        base = np.log10((count + 0.5) / (counts.tokens + 0.5 * (counts.distinct + 1)))
        tokens = numbered(keys, bounds, outputs, own_words)
        chance = log_probabilities(model, tokens, own_words.first) / np.log(10)
        group = tokens.words.astype(np.int64) - FREQUENT - 1
        within = np.log10((count + 0.5) / (counts.rest_tokens[group] + 0.5 * (counts.rest_words[group] + 1)))
        chance += np.where((group >= 0) & (tokens.rows == own_words.first[group + 1] - 1), within, 0)

        def total(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, bounds[:-1]) if len(bounds) > 1 else values[:0]

        return pa.table({
            "doc_id": table.column("doc_id"),
            "n_tokens": pa.array(np.diff(bounds), pa.int64()),
            "n_known": pa.array(total((count > 0).astype(np.int64)), pa.int64()),
            "train_tokens": pa.array([counts.tokens] * table.num_rows, pa.int64()),
            "base_score": pa.array(total(base), pa.float64()),
            "score": pa.array(total(chance), pa.float64()),
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
