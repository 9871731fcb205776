"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed is a few words at fixed distances; the masks leave out some positions, so a
replaced word between them does not hide a passage. Seeds of the benchmark and of
the documents meet by hash. Around each hit the texts are compared word by word, and
the longest stretch that agrees in the asked share of positions is reported.

The benchmark is handled in blocks of bounded size; each is sent to the executors
and compared with all documents, which are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.words import mix, small_batches, word_hashes

#: Compared word positions of each seed, five words each. Every stretch with 8 agreeing
#: words and 80 percent agreement holds one of these seeds.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 3, 5), (0, 1, 4, 5, 7), (0, 3, 6, 7, 8))
#: Benchmark texts of fewer words than a seed are looked up whole.
WHOLE = ((0,), (0, 1), (0, 1, 2), (0, 1, 2, 3))
BLOCK_BYTES = 8 << 20
_FILTER_BITS = 22
_PIECE = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Items(NamedTuple):
    """One block of the benchmark: ids, words, and seeds sorted by hash and by the seed before."""

    ids: list
    words: np.ndarray
    bounds: np.ndarray
    known: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    position: np.ndarray
    present: np.ndarray
    masks: list


def seeds(words: np.ndarray, bounds: np.ndarray, masks: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, word position, hash one word before) of every seed of ``masks`` that lies within
    one text; the third is 0 at the start of a text."""
    starts, ends = (np.repeat(x, np.diff(bounds)) for x in (bounds[:-1], bounds[1:]))
    keys, places, before = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for mask in masks:
        number = (MASKS + WHOLE).index(mask)
        at = np.arange(max(0, len(words) - mask[-1]))
        key = np.full(len(at), number, np.uint64)
        for offset in mask:
            key = key * _STEP + words[offset : offset + len(at)]
        key = mix(key)
        last = np.where(at > starts[: len(at)], np.roll(key, 1), np.uint64(0))
        whole = at + mask[-1] < ends[: len(at)]
        keys.append(key[whole])
        places.append(at[whole])
        before.append(last[whole])
    return np.concatenate(keys), np.concatenate(places), np.concatenate(before)


def _ranks(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in the sorted ``known``, from 1; 0 for others."""
    rank = np.searchsorted(known, keys)
    same = np.append(known, np.uint64(0))[rank] == keys
    return np.where(same & (rank < len(known)), rank + 1, 0)


def index_items(ids: list, texts: list) -> Items:
    words, bounds = word_hashes(pa.array(texts, pa.string()))
    sizes = np.diff(bounds)
    found = [seeds(words, bounds, MASKS)]
    short = [mask for mask in WHOLE if (sizes == len(mask)).any()]
    for mask in short:
        keys, places, before = seeds(words, bounds, [mask])
        whole = np.repeat(sizes, sizes)[places] == len(mask)
        found.append((keys[whole], places[whole], before[whole]))
    keys, places, before = (np.concatenate(x) for x in zip(*found))
    known = np.unique(keys)
    pairs = (_ranks(known, keys) << 32) + _ranks(known, before)
    order = np.argsort(pairs, kind="stable")
    places = places[order]
    item = np.searchsorted(bounds, places, side="right") - 1
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[keys >> np.uint64(64 - _FILTER_BITS)] = True
    return Items(ids, words, bounds, known, pairs[order], item, places - bounds[item], present, [*MASKS, *short])


def _hits(words: np.ndarray, bounds: np.ndarray, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word position, item seed) of equal seeds, in pieces of bounded size.

    Where the seeds one word before are equal too, they show the same alignment, so the pair
    is left out. A run of n equal words thus meets one of m in n + m pairs, not n times m.
    """
    keys, places, before = seeds(words, bounds, items.masks)
    near = items.present[keys >> np.uint64(64 - _FILTER_BITS)]
    rank, places, before = _ranks(items.known, keys[near]), places[near], before[near]
    rank, places, before = rank[rank > 0], places[rank > 0], before[rank > 0]
    last = _ranks(items.known, before)
    # No item seed follows a seed that the block doesn't have.
    last = (rank << 32) + np.where(last > 0, last, (1 << 32) - 1)
    cuts = [
        np.searchsorted(items.seeds, x, side)
        for x, side in ((rank << 32, "left"), (last, "left"), (last, "right"), ((rank + 1) << 32, "left"))
    ]
    low, high, places = np.concatenate(cuts[::2]), np.concatenate(cuts[1::2]), np.concatenate([places, places])
    count = high - low
    total = np.cumsum(count)
    start = 0
    while start < len(count):
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + _PIECE, side="right")))
        c = count[start:end]
        within = np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c)
        yield np.repeat(places[start:end], c), np.repeat(low[start:end], c) + within
        start = end


def longest_stretch(same: np.ndarray, percent: int, least: int) -> tuple[int, int, int]:
    """(start, end, agreeing positions) of the longest stretch that has ``least`` agreeing
    positions and ``percent`` of 100, and begins and ends with one; zeros without any."""
    gains = np.concatenate([[0], np.cumsum(np.where(same, 100 - percent, -percent))])
    agreed = np.concatenate([[0], np.cumsum(same)])
    ends = np.flatnonzero(same) + 1
    if len(ends) < least:
        return 0, 0, 0
    # The first start that leaves an end enough agreement also leaves it the most agreeing positions.
    lowest = np.minimum.accumulate(np.where(same, gains[:-1], np.iinfo(np.int64).max))
    starts = np.searchsorted(-lowest, -gains[ends], side="left")
    lengths = np.where(agreed[ends] - agreed[starts] >= least, ends - starts, 0)
    best = int(np.argmax(lengths))
    if not lengths[best]:
        return 0, 0, 0
    start, end = int(starts[best]), int(ends[best])
    return start, end, int(agreed[end] - agreed[start])


def overlaps(texts: pa.Array, items: Items, percent: int, least: int) -> list[tuple[int, int, int, int, int]]:
    """(row, item, first word, words, agreeing words) of the longest stretch for each row and
    item; of equally long ones the first, then the one that agrees most."""
    words, bounds = word_hashes(texts)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for place, hit in _hits(words, bounds, items):
        row = np.searchsorted(bounds, place, side="right") - 1
        lines = np.unique(np.stack([row, items.item[hit], place - items.position[hit]], axis=1), axis=0)
        begins = np.maximum(lines[:, 2], bounds[lines[:, 0]])
        ends = np.minimum(lines[:, 2] + np.diff(items.bounds)[lines[:, 1]], bounds[lines[:, 0] + 1])
        for (r, i, shift), begin, end in zip(lines.tolist(), begins.tolist(), ends.tolist()):
            found = best.get((r, i), (0, 0, 0))
            # Most alignments of repeated words are too short to matter.
            if (end - begin, -begin) < found[:2]:
                continue
            a, b = int(items.bounds[i]), int(items.bounds[i + 1])
            same = words[begin:end] == items.words[a + begin - shift : a + end - shift]
            start, stop, agree = longest_stretch(same, percent, min(least, b - a))
            if stop > start:
                best[r, i] = max(found, (stop - start, -begin - start, agree))
    return [(r, i, -first - int(bounds[r]), size, agree) for (r, i), (size, first, agree) in best.items()]


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(total / BLOCK_BYTES))
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        yield index_items([r[0] for r in rows], [r[1] for r in rows])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, percent: int = 80, least: int = 8) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_matched) for each document and benchmark item that overlap.

    A stretch counts when ``least`` words agree (all words of a shorter item) and at
    least ``percent`` of 100 positions do. All such stretches are found from 8 words and
    80 percent on; below that, some with many replaced words are missed. Texts without
    words match nothing. Repeated items count once, repeated documents are each reported,
    and other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    doc_kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {doc_kind}, item_id {item_kind}, first_word long, n_words long, n_matched long"

    def block_overlaps(shared) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in small_batches(batches, "text"):
                found = overlaps(batch.column("text"), items, percent, least)
                table = pa.table({
                    "doc_id": batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64())),
                    "item_id": pa.array([items.ids[f[1]] for f in found]) if found else pa.array([], pa.int64()),
                    **{name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(("first_word", "n_words", "n_matched"), 2)},
                })
                yield from table.to_batches() if found else ()

        return docs.select("doc_id", "text").mapInArrow(find, schema)

    return reduce(DataFrame.unionByName, (block_overlaps(context.broadcast(items)) for items in _blocks(benchmark)))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, percent: int = 80, least: int = 8) -> DataFrame:
    """``docs`` without the documents that ``benchmark_overlaps`` would report; all columns stay."""
    for items in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                keep = np.ones(batch.num_rows, bool)
                keep[[f[0] for f in overlaps(batch.column("text"), shared.value, percent, least)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
