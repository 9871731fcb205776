"""Removal of passages that an earlier document holds, by column-wise suffix sorting.

A passage is any string of ``WINDOW`` bytes. Sorting every suffix of a corpus would
move all of it many times, so suffixes are first cut to where repeats can be:

1. Every window has an anchor, the short string in it with the least hash. Equal
   windows have equal anchors at equal places. Each block of documents sends its
   distinct anchors to buckets, which tell the blocks those that other documents share.
2. Around each shared anchor, a block sends one segment that covers all windows with
   that anchor; equal segments of a block go once, with their least document.
3. A bucket sorts its segments column by column from the right, inserting one symbol
   of every segment each round. It keeps the order of the suffixes and how far
   neighbours agree; neighbours that agree over a whole window are the same passage,
   and those of a later document than the passage's first are marked.

The marks go back to the blocks, which cut the marked bytes out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.llm.blocks import BLOCK_BYTES, bucket_codes, by_bucket, in_blocks
from staylens.llm.words import mix, powers, range_names, text_buffer

WINDOW = 50
ANCHOR = 18
SPAN = WINDOW - ANCHOR
WIDTH = ANCHOR + 2 * SPAN
_BASE = 0x9E3779B97F4A7C15
_LAST = np.iinfo(np.int64).max
_PIECE = 1 << 20


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Best of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def range_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data), _BASE), dtype=np.uint64)])
    return mix((sums[width:] - sums[:-width]) * powers(len(data) - width + 1, pow(_BASE, -1, 1 << 64)))


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of each anchor of any window that lies within one text."""
    places, keys = [], []
    for at in range(0, len(data) - ANCHOR + 1 if len(data) >= WINDOW else 0, _PIECE):
        low, high = max(0, at - SPAN), min(len(data), at + _PIECE + WINDOW + SPAN)
        hashes = range_hashes(data[low:high], ANCHOR)
        least = _sliding(hashes, SPAN + 1, np.minimum)
        starts = np.arange(low, low + len(least))
        ends = offsets[np.minimum(np.searchsorted(offsets, starts, side="right"), len(offsets) - 1)]
        least[starts + WINDOW > ends] = 0
        reach = np.concatenate([np.zeros(SPAN, np.uint64), least, np.zeros(SPAN, np.uint64)])
        found = np.flatnonzero(_sliding(reach, SPAN + 1, np.maximum) == hashes)
        found = found[(found + low >= at) & (found + low < at + _PIECE)]
        places.append(found + low)
        keys.append(hashes[found])
    return np.concatenate([*places, np.zeros(0, np.int64)]), np.concatenate([*keys, np.zeros(0, np.uint64)])


def mark_repeats(symbols: np.ndarray, usable: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each segment, a bit for each window start whose window an earlier owner has too.

    ``symbols``: segments by columns; ``usable``: bits of the window starts whose window
    lies within the document; ``owner``: document of each segment.
    """
    count, width = symbols.shape
    marks = np.zeros(count, np.uint64)
    order = np.arange(count)
    differ = np.full(count + 1, width, np.int16)  # first column in which a suffix and the one before differ
    for column in range(width - 1, -1, -1):
        symbol = symbols[order, column]
        new = np.argsort(symbol, kind="stable")
        if count > 1:
            between = np.repeat(new + 1, 2)[1:-1]
            reached = np.minimum.reduceat(differ, between)[::2]
            differ[1:count] = np.where(symbol[new[1:]] == symbol[new[:-1]], reached, column)
        differ[0] = column
        order = order[new]
        if column <= width - WINDOW:
            bit = np.uint64(1 << column)
            inside = (usable[order] & bit) != 0
            own = owner[order]
            starts = np.flatnonzero(differ[:count] < column + WINDOW)
            first = np.minimum.reduceat(np.where(inside, own, _LAST), starts)
            later = inside & (np.repeat(first, np.diff(np.append(starts, count))) < own)
            marks[order[later]] |= bit
    return marks


def _block_text(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The block in a fixed order, its bytes, offsets and document ids; a null id comes last."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    data, offsets = text_buffer(table.column("text"))
    return table, data, offsets, table.column("doc_id").cast(pa.int64()).fill_null(_LAST).to_numpy()


def _packets(columns: dict) -> pa.Table:
    kinds = {int: pa.int32(), bytes: pa.binary()}
    return pa.table({name: pa.array(values, kinds[kind]) for name, (kind, values) in columns.items()})


def _raw(array: np.ndarray, kind) -> bytes:
    return np.ascontiguousarray(array, kind).tobytes()


def remove_repeats(docs: DataFrame, as_text: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans and kept: the text without its repeated passages.

    A byte goes when a string of 50 bytes over it also starts in a document with a
    smaller doc_id. Repeats are judged on the whole input. ``kept`` is binary; with
    ``as_text`` it is text, without the rests of characters that a cut went through.
    Null texts count as empty. Rows with one doc_id are not earlier than each other, and
    rows without an id come after all others. Other columns stay, but for those named
    like the new ones.
    """
    made = ["n_bytes", "n_removed", "n_spans", "kept", "block"]
    docs, blocks = in_blocks(docs.drop(*made), block_bytes)
    kept_kind = "string" if as_text else "binary"
    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("block").schema)

    def list_anchors(table: pa.Table) -> pa.Table:
        table, data, offsets, ids = _block_text(table)
        places, keys = anchors(data, offsets)
        keys = bucket_codes(keys, blocks)
        doc = ids[np.searchsorted(offsets, places, side="right") - 1]
        order = np.lexsort((doc, keys))
        keys, doc = keys[order], doc[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        several = np.maximum.reduceat(doc, first) != doc[first] if len(first) else np.zeros(0, bool)
        keys = keys[first]
        _, ends = by_bucket(keys, blocks)
        full = np.flatnonzero(np.diff(ends))
        return _packets({
            "bucket": (int, full),
            "block": (int, [table.column("block")[0].as_py()] * len(full)),
            "keys": (bytes, [_raw(keys[ends[b] : ends[b + 1]], "<u4") for b in full]),
            "several": (bytes, [_raw(several[ends[b] : ends[b + 1]], "u1") for b in full]),
        })

    def find_shared(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(k, "<u4") for k in table.column("keys").to_pylist()]
        several = np.frombuffer(b"".join(table.column("several").to_pylist()), np.uint8)
        keys = np.concatenate(lists)
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        equal = ranked[1:] == ranked[:-1]
        shared = several[order] > 0
        shared[1:] |= equal
        shared[:-1] |= equal
        answer = np.zeros(len(keys), bool)
        answer[order] = shared
        parts = np.split(answer, np.cumsum([len(k) for k in lists])[:-1])
        some = [i for i, part in enumerate(parts) if part.any()]
        return _packets({
            "block": (int, table.column("block").take(pa.array(some, pa.int64())).to_pylist()),
            "bucket": (int, [table.column("bucket")[0].as_py()] * len(some)),
            "keys": (bytes, [_raw(lists[i][parts[i]], "<u4") for i in some]),
        })

    def cut_segments(table: pa.Table, answers: pa.Table) -> pa.Table:
        names = ("symbols", "usable", "owner", "place", "segment", "later")
        if not table.num_rows or not answers.num_rows:
            return _packets({"bucket": (int, []), "block": (int, []), **{name: (bytes, []) for name in names}})
        table, data, offsets, ids = _block_text(table)
        told = zip(answers.column("bucket").to_pylist(), answers.column("keys").to_pylist())
        shared = np.sort(np.concatenate([np.frombuffer(k, "<u4") | np.uint64(b << 32) for b, k in told]))
        places, keys = anchors(data, offsets)
        keys = bucket_codes(keys, blocks)
        near = shared[np.minimum(np.searchsorted(shared, keys), len(shared) - 1)] == keys
        places, keys = places[near], keys[near]
        row = np.searchsorted(offsets, places, side="right") - 1
        low = np.maximum(places - SPAN, offsets[row])
        high = np.minimum(places + ANCHOR + SPAN, offsets[row + 1])
        whole = mix(range_names(data, low, high) + ((places - low) * 128 + (high - places)).astype(np.uint64))
        order = np.lexsort((ids[row], whole))
        fresh = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])[: len(order)]
        segment = np.empty(len(order), np.int64)
        segment[order] = np.cumsum(fresh) - 1
        first = order[fresh]
        owner = ids[row[first]]
        later = ids[row] > owner[segment]
        padded = np.concatenate([np.zeros(SPAN, np.uint8), data, np.zeros(WIDTH, np.uint8)])
        begin, end = low[first] - places[first] + SPAN, high[first] - places[first] + SPAN
        usable = np.zeros(len(first), np.uint64)
        for column in range(SPAN + 1):
            usable |= ((begin <= column) & (column + WINDOW <= end)).astype(np.uint64) << np.uint64(column)
        alike = np.argsort(keys[first], kind="stable")  # like segments side by side compress well
        own_order, own_ends = alike, np.searchsorted(keys[first][alike] >> np.uint64(32), np.arange(blocks + 1))
        rank = np.empty(len(first), np.int64)
        rank[own_order] = np.arange(len(first))
        all_order, all_ends = by_bucket(keys, blocks)
        rows = {name: (bytes, []) for name in names}
        full = np.flatnonzero(np.diff(own_ends))
        for b in full:
            own, every = own_order[own_ends[b] : own_ends[b + 1]], all_order[all_ends[b] : all_ends[b + 1]]
            text = padded[places[first[own]][:, None] + np.arange(WIDTH)]
            column = np.arange(WIDTH)
            text[(column < begin[own][:, None]) | (column >= end[own][:, None])] = 0
            packet = (_raw(text, "u1"), _raw(usable[own], "<u8"), _raw(owner[own], "<i8"), _raw(places[every], "<u4"), _raw(rank[segment[every]] - own_ends[b], "<i4"), _raw(later[every], "u1"))
            for name, value in zip(names, packet):
                rows[name][1].append(value)
        return _packets({"bucket": (int, full), "block": (int, [table.column("block")[0].as_py()] * len(full)), **rows})

    def sort_segments(table: pa.Table) -> pa.Table:
        def read(name: str, kind) -> list[np.ndarray]:
            return [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]

        usable = read("usable", "<u8")
        marks = mark_repeats(np.concatenate(read("symbols", "u1")).reshape(-1, WIDTH), np.concatenate(usable), np.concatenate(read("owner", "<i8")))
        found = []
        at = 0
        for own, places, segment, later in zip(usable, read("place", "<u4"), read("segment", "<i4"), read("later", "u1")):
            bits = np.where(later > 0, own[segment], marks[at : at + len(own)][segment])
            found.append((_raw(places[bits > 0], "<u4"), _raw(bits[bits > 0], "<u8")))
            at += len(own)
        return _packets({"block": (int, table.column("block").to_pylist()), "place": (bytes, [f[0] for f in found]), "bits": (bytes, [f[1] for f in found])})

    def cut_out(table: pa.Table, marks: pa.Table) -> pa.Table:
        table, data, offsets, _ = _block_text(table)
        repeated = np.zeros(len(data) + 1, np.int8)
        for places, bits in zip(marks.column("place").to_pylist(), marks.column("bits").to_pylist()):
            places, bits = np.frombuffer(places, "<u4").astype(np.int64), np.frombuffer(bits, "<u8")
            for column in range(SPAN + 1):
                repeated[places[(bits >> np.uint64(column)) & np.uint64(1) > 0] - SPAN + column] = 1
        sums = np.concatenate([np.zeros(WINDOW, np.int32), np.cumsum(repeated[:-1], dtype=np.int32)])
        gone = sums[WINDOW:] > sums[:-WINDOW]
        del repeated, sums
        edge = gone.copy()
        edge[1:] &= ~gone[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        edge[inner] = gone[inner]
        removed, spans = (np.concatenate([[0], np.cumsum(x, dtype=np.int32)[offsets[1:] - 1]]) if len(data) else np.zeros(len(offsets), np.int64) for x in (gone, edge))
        removed, spans = (np.where(offsets > 0, x, 0) for x in (removed, spans))
        cut = offsets - removed
        left = data[~gone].tobytes()
        kept = [left[a:b] for a, b in zip(cut[:-1].tolist(), cut[1:].tolist())]
        if as_text:
            kept = [k.decode("utf-8", "ignore") for k in kept]
        for name, values in (("n_bytes", np.diff(offsets)), ("n_removed", np.diff(removed)), ("n_spans", np.diff(spans))):
            table = table.append_column(name, pa.array(values, pa.int64()))
        return table.append_column("kept", pa.array(kept, pa.string() if as_text else pa.binary())).drop_columns("block")

    whole = docs.groupBy("block")
    listed = whole.applyInArrow(list_anchors, "bucket int, block int, keys binary, several binary")
    shared = listed.groupBy("bucket").applyInArrow(find_shared, "block int, bucket int, keys binary")
    segments = whole.cogroup(shared.groupBy("block")).applyInArrow(
        cut_segments, "bucket int, block int, symbols binary, usable binary, owner binary, place binary, segment binary, later binary"
    )
    marks = segments.groupBy("bucket").applyInArrow(sort_segments, "block int, place binary, bits binary")
    return whole.cogroup(marks.groupBy("block")).applyInArrow(cut_out, f"{out}, n_bytes long, n_removed long, n_spans long, kept {kept_kind}")
