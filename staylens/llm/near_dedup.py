"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

A document is the set of its distinct word shingles. SuperMinHash walks each
element's own random permutation of the signature's slots, one slot a level, so the
slots of a document are filled without repetition; the walk stops at the level where
every slot has a value, because later levels can only be larger. Documents that share
all slots of a band are candidates. Every candidate pair is compared on full sets.

Documents with equal sets are one node from the start, so large groups of copies cost
a partial aggregation. A node whose own shingles, those no other candidate has, are too
many cannot be linked and needs no comparison. Within a band's bucket, nodes are first
compared with the one that has the fewest of its own; only nodes that are still in
different components afterwards, and whose own shingles allow it, are compared with
each other. So a bucket of near-copies does not expand into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.words import mix, small_batches, word_hashes
from staylens.operators.components import connected_components
from staylens.session import cut_lineage

_EMPTY = np.uint64(2**64 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Text hashed at a time; its tables take about 40 times as much memory.
_TEXT_BYTES = 1 << 19


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles; a text of fewer words is one shingle."""
    hashes, bounds = word_hashes(texts)
    shingles = np.full(max(0, len(hashes) - width + 1), width, np.uint64)
    for i in range(width):
        shingles = shingles * _STEP + hashes[i : i + len(shingles)]
    shingles = mix(shingles)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(shingles[a : b - width + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for h in hashes[a:b]:
                whole = whole * _STEP + h
            sets.append(mix(whole))
    return sets


def superminhash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One signature of ``size`` slots per set: level in the upper half, rank in the lower."""
    slots = np.full((len(sets), size), _EMPTY)
    flat = slots.reshape(-1)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
    order = None
    for level in range(size):
        if not len(elements):
            break
        draw = mix(elements + np.uint64((level + 1) * int(_STEP) & 0xFFFFFFFFFFFFFFFF))
        pick = level + ((draw >> np.uint64(32)) * np.uint64(size - level) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            at = np.arange(len(elements))
            slot = order[at, pick]
            order[at, pick] = order[at, level]
        np.minimum.at(flat, rows * size + slot, np.uint64(level << 32) | (draw & np.uint64(0xFFFFFFFF)))
        unfinished = (slots.max(axis=1) >= np.uint64((level + 1) << 32))[rows]
        if order is None:
            rows, elements, pick = rows[unfinished], elements[unfinished], pick[unfinished]
            order = np.tile(np.arange(size, dtype=np.int16), (len(elements), 1))
            order[np.arange(len(elements)), pick] = 0
        elif unfinished.mean() < 0.7:
            rows, elements, order = rows[unfinished], elements[unfinished], order[unfinished]
    return slots


def band_keys(slots: np.ndarray, rows_per_band: int) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bands = slots.reshape(len(slots), -1, rows_per_band)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(rows_per_band):
        keys = mix(keys * _STEP + bands[:, :, i])
    return keys


def _signatures(docs: DataFrame, width: int, size: int, rows_per_band: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _TEXT_BYTES):
            sets = shingle_sets(batch.column("text"), width)
            keys = band_keys(superminhash(sets, size), rows_per_band)
            digest = [(s.sum(dtype=np.uint64), mix(s ^ _STEP).sum(dtype=np.uint64)) for s in sets]
            columns = [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(np.array([d[i] for d in digest], np.uint64).view(np.int64)) for i in (0, 1)),
                pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), pa.array(keys.reshape(-1).view(np.int64))),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _TEXT_BYTES):
            sets = shingle_sets(batch.column("text"), width)
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.record_batch([batch.column("node"), pa.ListArray.from_arrays(ends, pa.array(values))], names=["node", "shingles"])

    return docs.select("node", "text").mapInArrow(collect, "node long, shingles array<long>")


def _common(sets: DataFrame) -> DataFrame:
    """(node, common): shingles of each node that another node has too.

    Two nodes share at most the lesser of their counts, which bounds their similarity.
    """
    holders = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("node").alias("node"), F.count("*").alias("c"))
    own = holders.where("c = 1").groupBy("node").agg(F.count("*").alias("own"))
    return sets.select("node", F.size("shingles").alias("size")).join(own, "node", "left").groupBy("node").agg(F.max(F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (hub, node) with ``linked``, from full sets, and how the node's set differs
    from the hub's: ``missing`` and ``extra`` shingles."""
    both = pairs.join(sets.select(F.col("node").alias("hub"), F.col("shingles").alias("x")), "hub").join(
        sets.select("node", F.col("shingles").alias("y")), "node"
    )
    differing = both.select("hub", "node", F.size("x").alias("hub_n"), F.size("y").alias("n"), F.array_except("x", "y").alias("missing"), F.array_except("y", "x").alias("extra"))
    shared = F.col("hub_n") - F.size("missing")
    return differing.withColumn("linked", 100 * shared >= percent * (F.col("hub_n") + F.col("n") - shared)).drop("n")


def _components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge (a, b)."""
    touching = edges.select(F.col("a").alias("hub"), F.explode(F.array("a", "b")).alias("node"))
    return connected_components(touching, "hub", "node")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, size: int = 128, rows_per_band: int = 4) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text, ...).

    Documents are linked when 100 * shared shingles >= ``percent`` * all shingles of
    both; component_id is the least doc_id reachable over links. With the defaults, a
    pair at the threshold misses every band with probability below 1e-7. Texts that are
    null or without words have no shingles and no links. Rows with one doc_id count as
    one document. A row without doc_id takes the component of its copies, and is kept
    only if it has none. Other columns are ignored.
    """
    signed = cut_lineage(_signatures(docs, width, size, rows_per_band))
    equal = ["n_shingles", "set_a", "set_b"]
    nodes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*equal).agg(F.min("doc_id").alias("node"))
    nodes = cut_lineage(nodes)
    first = signed.select(F.col("doc_id").alias("node"), *equal, "bands").join(nodes, ["node", *equal], "left_semi")
    banded = first.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("key"))
    crowded = banded.groupBy("key").count().where("count > 1").select("key")
    members = cut_lineage(banded.join(crowded, "key", "left_semi"))

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    sets = cut_lineage(_sets(texts.join(members.select("node").distinct(), "node", "left_semi"), width))

    able = members.join(_common(sets), "node").where(F.col("common") * 100 >= F.col("n") * percent)
    central = F.struct(F.col("common") / F.col("n"), -F.col("node"))
    hubs = able.groupBy("key").agg(F.max_by("node", central).alias("hub"), F.count("*").alias("c")).where("c > 1").select("key", "hub")
    able = cut_lineage(able.join(hubs, "key"))
    spokes = cut_lineage(_compared(able.where("hub != node").select("hub", "node").distinct(), sets, percent))
    edges = spokes.where("linked").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    groups = _components(edges)

    placed = able.join(groups, "node", "left").select("key", "hub", "node", "n", "common", F.coalesce("component", "node").alias("c"))
    mixed = placed.groupBy("key").agg(F.min("c").alias("low"), F.max("c").alias("high"), F.count("*").alias("rows")).where("low < high and rows > 2")
    apart = placed.join(mixed.select("key"), "key", "left_semi").join(spokes, ["hub", "node"])
    left, right = (apart.select("key", "hub_n" if side == "1" else F.lit(0).alias("_"), *(F.col(x).alias(x + side) for x in ("node", "n", "common", "c", "missing", "extra"))) for side in "12")
    # Both sets are known by their differences from one hub, so the join itself compares them in full.
    most = F.least("common1", "common2")
    possible = most * 100 >= (F.col("n1") + F.col("n2") - most) * percent
    shared = F.col("hub_n") - F.size(F.array_union("missing1", "missing2")) + F.size(F.array_intersect("extra1", "extra2"))
    close = 100 * shared >= percent * (F.col("n1") + F.col("n2") - shared)
    rest = left.join(right, "key").where("node1 < node2 and c1 != c2").where(possible).where(close)
    more = cut_lineage(rest.select(F.col("node1").alias("a"), F.col("node2").alias("b")).distinct())
    if not more.isEmpty():
        groups = _components(edges.unionByName(more))

    named = nodes.join(groups, "node", "left").select(*equal, F.coalesce("component", "node").alias("component_id"))
    found = signed.drop("bands").join(named, equal, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
