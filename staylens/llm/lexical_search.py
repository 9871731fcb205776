"""Best documents for each item by the words they share, over a term-partitioned index.

Every word of the items has an owner, by how many documents hold it. Bundles of items
visit the owners one after another, those of the rarest words first. They carry an
accumulator for each document that can still be among the best, and each owner adds the
scores of its words. All scores are integers, so their order is exact.

The index is cut into slices of consecutive documents, and a bundle visits the slices of
an owner side by side, so no word, however common, is the work of a single task. What the
remaining owners can add at most tells which accumulators are safe to drop.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.words import PUNCTUATION, segments, small_batches
from staylens.session import cut_lineage, fresh_folder

#: Owners by the largest share of all documents that hold a word of theirs.
OWNERS = (1 / 256, 1 / 16, 1.0)
BUNDLE_ITEMS = 256
BROADCAST_BYTES = 64 << 20
_CODE_BITS = 24
_MOST = 1_000_000  # no word of weight 1 adds more to a score
_NO_ID = np.iinfo(np.int64).max


def _raw(array: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(array, kind).tobytes()


def _read(value: pa.Scalar, kind: str) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of each word: letters and digits, A-Z lower-cased, of null texts none."""
    parts = [(s.hashes, s.rows) for s in segments(texts, separator=PUNCTUATION)]
    return np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in parts)]), np.concatenate([np.zeros(0, np.int64), *(r for _, r in parts)])


def item_words(items: DataFrame) -> DataFrame:
    """(item_id, word, times); rows of one item_id are one item, equal rows count once."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, rows = _words(batch.column("text"))
            ids = batch.column("item_id").take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([ids, pa.array(hashes.view(np.int64))], names=["item_id", "word"])

    kind = items.schema["item_id"].dataType.simpleString()
    found = items.select("item_id", "text").distinct().mapInArrow(split, f"item_id {kind}, word long")
    return found.groupBy("item_id", "word").agg(F.count("*").alias("times"))


def index_slices(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Slices of ``docs``: ids, numbers of words, and the places of all ``words`` in them.

    ``words`` only narrow the index down, by a code of 24 bits, so they take up to 2 MB
    in a task however many they are.
    """
    codes = words.select(F.shiftrightunsigned("word", 64 - _CODE_BITS).cast("int").alias("code")).distinct().toArrow()
    wanted = np.zeros(1 << _CODE_BITS, bool)
    wanted[codes.column("code").to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).view(bool)
        number = TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, "text"):
            hashes, rows = _words(batch.column("text"))
            lengths = np.bincount(rows, minlength=batch.num_rows)
            inside = wanted[hashes >> np.uint64(64 - _CODE_BITS)]
            hashes, rows = hashes[inside], rows[inside]
            order = np.lexsort((rows, hashes))
            hashes, rows = hashes[order], rows[order]
            fresh = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])[: len(hashes)])
            times = np.diff(np.append(fresh, len(hashes)))
            hashes, rows = hashes[fresh], rows[fresh]
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
            packet = {
                "slice": number,
                "worded": int((lengths > 0).sum()),
                "total": int(lengths.sum()),
                "ids": _raw(batch.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy(), "<i8"),
                "lengths": _raw(lengths, "<u4"),
                "words": _raw(hashes[first], "<u8"),
                "holders": _raw(np.diff(np.append(first, len(hashes))), "<u4"),
                "places": _raw(rows, "<u4"),
                "times": _raw(times, "<u4"),
            }
            number += 1
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in packet.values()], names=list(packet))

    folder = fresh_folder(docs.sparkSession, "index")
    schema = "slice long, worded long, total long, ids binary, lengths binary, words binary, holders binary, places binary, times binary"
    docs.select("doc_id", "text").mapInArrow(index, schema).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _holders(slices: DataFrame) -> DataFrame:
    """(word, number of documents that hold it)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, holders in zip(*batch.columns):
                yield pa.RecordBatch.from_arrays([pa.array(_read(words, "<i8")), pa.array(_read(holders, "<u4").astype(np.int64))], names=["word", "holders"])

    counted = slices.select("words", "holders").mapInArrow(count, "word long, holders long")
    return counted.groupBy("word").agg(F.sum("holders").alias("holders"))


def _bundles(words: DataFrame, documents: int, count: int) -> DataFrame:
    """A row for each bundle and owner: the owner's words of the bundle's items, and their weights."""
    kind = words.schema["item_id"].dataType.simpleString()

    def bundle(table: pa.Table) -> pa.Table:
        ids, item = np.unique(table.column("code").to_numpy(), return_inverse=True)
        first = np.unique(item, return_index=True)[1]
        holders = table.column("holders").to_numpy()
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64) * table.column("times").to_numpy()
        owner = np.searchsorted(np.array(OWNERS[:-1]) * documents, holders, side="left")
        rows = []
        for number in range(len(OWNERS)):
            own = owner == number
            later = np.zeros(len(ids), np.int64)
            np.add.at(later, item[owner > number], weight[owner > number])
            rows.append((_raw(item[own], "<u4"), _raw(table.column("word").to_numpy()[own], "<i8"), _raw(weight[own], "<i8"), _raw(later * _MOST, "<i8")))
        names = pa.array([table.column("item_id").take(pa.array(first)).to_pylist()] * len(OWNERS), pa.list_(table.schema.field("item_id").type))
        columns = {"bundle": pa.array([table.column("bundle")[0].as_py()] * len(OWNERS), pa.int32()), "owner": pa.array(range(len(OWNERS)), pa.int32()), "item_ids": names}
        return pa.table(columns | {n: pa.array(v, pa.binary()) for n, v in zip(("items", "asked", "weights", "later"), zip(*rows))})

    code = F.xxhash64("item_id")
    placed = words.withColumn("code", code).withColumn("bundle", F.pmod(code, F.lit(count)).cast("int"))
    return placed.groupBy("bundle").applyInArrow(bundle, f"bundle int, owner int, item_ids array<{kind}>, items binary, asked binary, weights binary, later binary")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each item, of equal scores the least id.

    ``docs`` has doc_id (a whole number) and text, ``items`` item_id and text; other columns
    are ignored. Only scores above 0 count, so items without words, or without a word that
    some document holds, have no row. Repeated documents are each ranked; one without an id
    comes last among equal scores.
    """
    words = cut_lineage(item_words(items))
    slices = index_slices(docs, words)
    documents, total = slices.agg(F.coalesce(F.sum("worded"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    count = max(1, math.ceil(words.select("item_id").distinct().count() / BUNDLE_ITEMS))
    bundles = cut_lineage(_bundles(words.join(_holders(slices), "word"), documents, count))
    size = bundles.agg(F.sum(F.octet_length("items") + F.octet_length("asked") + F.octet_length("weights"))).first()[0] or 0

    def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What an owner has of a bundle's words in a slice: the documents and their scores for weight 1."""
        for batch in batches:
            for at in range(batch.num_rows):
                value = {name: batch.column(name)[at] for name in batch.schema.names}
                known, asked = _read(value["words"], "<u8"), _read(value["asked"], "<u8")
                place = np.minimum(np.searchsorted(known, asked), max(len(known) - 1, 0))
                hit = known[place] == asked if len(known) else np.zeros(len(asked), bool)
                used, word = np.unique(place[hit], return_inverse=True)
                ends = np.concatenate([[0], np.cumsum(_read(value["holders"], "<u4"), dtype=np.int64)])
                sizes = ends[used + 1] - ends[used]
                chosen = np.repeat(ends[used] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                places, times = _read(value["places"], "<u4")[chosen], _read(value["times"], "<u4")[chosen].astype(np.int64)
                long = np.array([25 + 75 * n * documents // total for n in _read(value["lengths"], "<u4").tolist()], np.int64)
                packet = {
                    "bundle": value["bundle"].as_py(), "slice": value["slice"].as_py(),
                    "ids": value["ids"].as_py(), "later": value["later"].as_py(),
                    "items": _raw(_read(value["items"], "<u4")[hit], "<u4"), "weights": _raw(_read(value["weights"], "<i8")[hit], "<i8"),
                    "word": _raw(word, "<u4"), "sizes": _raw(sizes, "<u4"), "places": _raw(places, "<u4"),
                    "scores": _raw(1_000_000_000 * times // (1000 * times + 8 * long[places]), "<u4"),
                }
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in packet.values()], schema=pa.schema([
                    (n, pa.int32() if n == "bundle" else pa.int64() if n == "slice" else pa.binary()) for n in packet
                ]))

    served = "bundle int, slice long, ids binary, later binary, items binary, weights binary, word binary, sizes binary, places binary, scores binary"
    carried = "bundle int, slice long, item binary, place binary, doc_id binary, score binary"

    def add(carried: pa.Table, own: pa.Table) -> pa.Table:
        """Accumulators of a bundle in a slice after one more owner; with no owner left, the best ``k``."""
        value = {name: own.column(name)[0] for name in own.schema.names}
        later, ids = _read(value["later"], "<i8"), _read(value["ids"], "<i8")
        sums = np.zeros((len(later), len(ids)), np.int64)
        for item, place, score in zip(*(carried.column(c) for c in ("item", "place", "score"))):
            sums[_read(item, "<u4"), _read(place, "<u4")] = _read(score, "<i8")
        places, scores = _read(value["places"], "<u4"), _read(value["scores"], "<u4").astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(_read(value["sizes"], "<u4"), dtype=np.int64)]).tolist()
        for item, weight, word in zip(*(_read(value[n], t).tolist() for n, t in (("items", "<u4"), ("weights", "<i8"), ("word", "<u4")))):
            at = slice(ends[word], ends[word + 1])
            sums[item, places[at]] += weight * scores[at]
        if len(ids) > k:
            # Others cannot pass the k-th best any more, as it only grows.
            least = np.partition(sums, len(ids) - k, axis=1)[:, len(ids) - k]
            sums[sums + later[:, None] < least[:, None]] = 0
        item, place = np.nonzero(sums)
        score = sums[item, place]
        if not later.any():
            order = np.lexsort((ids[place], -score, item))
            rank = np.arange(len(order)) - np.searchsorted(item, item)
            item, place, score = (x[order][rank < k] for x in (item, place, score))
        packet = {"item": _raw(item, "<u4"), "place": _raw(place, "<u4"), "doc_id": _raw(ids[place], "<i8") if not later.any() else b"", "score": _raw(score, "<i8")}
        return pa.table({"bundle": own.column("bundle"), "slice": own.column("slice"), **{n: pa.array([v], pa.binary()) for n, v in packet.items()}})

    best = docs.sparkSession.createDataFrame([], carried)
    meetings = slices.withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    for owner in range(len(OWNERS)):
        visitors = bundles.where(F.col("owner") == owner).drop("owner", "item_ids")
        own = meetings.join(F.broadcast(visitors) if size <= BROADCAST_BYTES else visitors, "bundle").mapInArrow(serve, served)
        best = best.groupBy("bundle", "slice").cogroup(own.groupBy("bundle", "slice")).applyInArrow(add, carried)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, item, doc_id, score in zip(*(batch.column(c) for c in ("bundle", "item", "doc_id", "score"))):
                ids = _read(doc_id, "<i8")
                yield pa.RecordBatch.from_arrays([
                    pa.array([bundle.as_py()] * len(ids), pa.int32()), pa.array(_read(item, "<u4").astype(np.int32)),
                    pa.array(ids, mask=ids == _NO_ID), pa.array(_read(score, "<i8")),
                ], names=["bundle", "item", "doc_id", "score"])

    rows = best.mapInArrow(unpack, "bundle int, item int, doc_id long, score long")
    order = Window.partitionBy("bundle", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = bundles.where("owner = 0").select("bundle", "item_ids")
    named = ranked.join(F.broadcast(names) if size <= BROADCAST_BYTES else names, "bundle")
    return named.select(F.get("item_ids", F.col("item")).alias("item_id"), "rank", "doc_id", "score")
