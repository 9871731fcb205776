"""Removal of runs of words that an earlier document holds, by recompression.

A phrase is any ``WINDOW`` consecutive words. Recompression shortens a text in rounds:
runs of one symbol get one name, then each pair of a left and a right symbol gets one.
Names and sides come from hashes of what they stand for, so all documents agree on them
without asking each other. Equal phrases therefore get equal symbols, except at their
edges, where a run or pair may reach beyond the phrase. What is left inside after the
last possible round, the core of the phrase, stands for several words.

Each block of documents sends its cores to buckets, which tell those that other documents
share. Only phrases with such a core can repeat; of these the words themselves are
compared, by a second exchange of hashes with the least document that holds them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.llm.blocks import BLOCK_BYTES, bucket_codes, by_bucket, in_blocks
from staylens.llm.words import mix, powers, range_names, text_buffer

WINDOW = 13
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LAST = np.iinfo(np.int64).max
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the words of all texts."""
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def sequence_hashes(names: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hash of the names from ``low`` to ``high``, each range not empty."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(names * powers(len(names), _BASE), dtype=np.uint64)])
    return mix((sums[high] - sums[low]) * powers(len(names), _INVERSE)[low] + (high - low).astype(np.uint64))


def shorten(names: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(names after one round, bounds in them of what surely lies within each range of names)."""
    fresh = np.concatenate([[True], names[1:] != names[:-1]])
    first = np.flatnonzero(fresh)
    length = np.diff(np.append(first, len(names))).astype(np.uint64)
    run = np.cumsum(fresh) - 1
    names = mix(names[first] + length * np.uint64(_BASE))
    low, high = run[low] + 1, run[high - 1]  # the outer runs may go on beyond the range
    right = (names >> np.uint64(63)) > 0
    last = len(names) - 1
    low = low + right[np.minimum(low, last)]
    high = high - ~right[np.maximum(high - 1, 0)]
    second = np.concatenate([[False], right[1:] & ~right[:-1]])
    paired = np.append(second[1:], False)
    after = np.append(names[1:], np.uint64(0))
    names = np.where(paired, mix(names * np.uint64(3) + mix(after)), names)[~second]
    place = np.cumsum(~second) - 1
    empty = low >= high
    return names, np.where(empty, 0, place[np.minimum(low, last)]), np.where(empty, 0, place[np.maximum(high - 1, 0)] + 1)


def cores(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the core of the phrase from each of ``starts``."""
    low, high = starts, starts + WINDOW
    found = sequence_hashes(names, low, high)
    left = np.arange(len(starts))
    while len(left):
        names, low, high = shorten(names, low, high)
        some = high > low
        left, low, high = left[some], low[some], high[some]
        if len(left):
            found[left] = sequence_hashes(names, low, high)
    return found


class _Block:
    """Documents in a fixed order with their words; a null id comes last."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.data, self.offsets = text_buffer(self.table.column("text"))
        self.starts, self.ends = word_places(self.data, self.offsets)
        self.names = range_names(self.data, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        ids = self.table.column("doc_id").cast(pa.int64()).fill_null(_LAST).to_numpy()
        self.owner = np.repeat(ids, np.diff(self.bounds))
        end = np.repeat(self.bounds[1:], np.diff(self.bounds))
        self.phrases = np.flatnonzero(np.arange(len(end)) + WINDOW <= end)

    @property
    def number(self) -> int:
        return self.table.column("block")[0].as_py()

    def cores(self, blocks: int) -> np.ndarray:
        return bucket_codes(cores(self.names, self.phrases), blocks) if len(self.phrases) else np.zeros(0, np.uint64)


def _least(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys in order, least and greatest owner of each)."""
    order = np.lexsort((owner, keys))
    keys, owner = keys[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], owner[first], owner[np.append(first[1:], len(keys)) - 1] if len(first) else owner


def _raw(array: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(array, kind).tobytes()


def _packets(**columns: list) -> pa.Table:
    return pa.table({name: pa.array(values, pa.int32() if name in ("block", "bucket") else pa.binary()) for name, values in columns.items()})


def _arrays(table: pa.Table, name: str, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]


def remove_phrases(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with n_words, n_removed and kept: the words that stay, joined by one space.

    A word goes when 13 consecutive words over it also start in a document with a smaller
    doc_id. Repeats are judged on the whole input; case counts. Null texts have no words.
    Rows with one doc_id are not earlier than each other, and rows without an id come after
    all others. Other columns stay, but for those named like the new ones or ``block``.
    """
    docs, blocks = in_blocks(docs.drop("n_words", "n_removed", "kept", "block"), block_bytes)
    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("block").schema)

    def list_cores(table: pa.Table) -> pa.Table:
        block = _Block(table)
        keys, least, most = _least(block.cores(blocks), block.owner[block.phrases])
        _, ends = by_bucket(keys, blocks)
        full = np.flatnonzero(np.diff(ends)).tolist()
        spans = [slice(ends[b], ends[b + 1]) for b in full]
        return _packets(bucket=full, block=[block.number] * len(full), keys=[_raw(keys[s], "<u4") for s in spans], several=[_raw(most[s] > least[s], "u1") for s in spans])

    def find_shared(table: pa.Table) -> pa.Table:
        lists = _arrays(table, "keys", "<u4")
        distinct, place, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        count[place[np.concatenate(_arrays(table, "several", "u1")) > 0]] = 2
        parts = np.split(count[place] > 1, np.cumsum([len(x) for x in lists])[:-1])
        some = [i for i, part in enumerate(parts) if part.any()]
        numbers, bucket = table.column("block").to_pylist(), table.column("bucket")[0].as_py()
        return _packets(block=[numbers[i] for i in some], bucket=[bucket] * len(some), keys=[_raw(lists[i][parts[i]], "<u4") for i in some])

    def list_phrases(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows or not shared.num_rows:
            return _packets(bucket=[], block=[], keys=[], owners=[])
        block = _Block(table)
        known = np.sort(np.concatenate([k | np.uint64(b << 32) for b, k in zip(shared.column("bucket").to_pylist(), _arrays(shared, "keys", "<u4"))]))
        codes = block.cores(blocks)
        phrases = block.phrases[known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes]
        keys, least, _ = _least(sequence_hashes(block.names, phrases, phrases + WINDOW), block.owner[phrases])
        ends = np.searchsorted((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32), np.arange(blocks + 1))
        full = np.flatnonzero(np.diff(ends)).tolist()
        spans = [slice(ends[b], ends[b + 1]) for b in full]
        return _packets(bucket=full, block=[block.number] * len(full), keys=[_raw(keys[s], "<u8") for s in spans], owners=[_raw(least[s], "<i8") for s in spans])

    def find_first(table: pa.Table) -> pa.Table:
        """For each block its phrases that other blocks have too, with the least document of all."""
        lists, owners = _arrays(table, "keys", "<u8"), np.concatenate(_arrays(table, "owners", "<i8"))
        keys = np.concatenate(lists)
        distinct, least, _ = _least(keys, owners)
        least = least[np.searchsorted(distinct, keys)]
        parts = np.split(least < owners, np.cumsum([len(x) for x in lists])[:-1])
        return _packets(block=table.column("block").to_pylist(), keys=[_raw(k[p], "<u8") for k, p in zip(lists, parts)])

    def cut_out(table: pa.Table, earlier: pa.Table) -> pa.Table:
        """A phrase goes if another block has it earlier, or this one in an earlier document."""
        block = _Block(table)
        owner = block.owner[block.phrases]
        gone = np.zeros(len(block.names) + 1, np.int32)
        if len(block.phrases):
            keys = sequence_hashes(block.names, block.phrases, block.phrases + WINDOW)
            distinct, least, _ = _least(keys, owner)
            known = np.concatenate([np.zeros(0, np.uint64), *_arrays(earlier, "keys", "<u8")])
            least[np.searchsorted(distinct, known)] = np.iinfo(np.int64).min
            gone[block.phrases[least[np.searchsorted(distinct, keys)] < owner]] = 1
        sums = np.concatenate([np.zeros(WINDOW, np.int32), np.cumsum(gone[:-1], dtype=np.int32)])
        left = sums[WINDOW:] == sums[:-WINDOW]
        removed = np.concatenate([[0], np.cumsum(~left)])[block.bounds]
        # A word stays with the white space before it, made one space, but for a text's first.
        starts, ends = block.starts[left], block.ends[left]
        counts = np.diff(block.bounds) - np.diff(removed)
        later = np.ones(len(starts), bool)
        later[(np.cumsum(counts) - counts)[counts > 0]] = False
        data, step = block.data.copy(), np.zeros(len(block.data) + 1, np.int8)
        data[starts[later] - 1] = 0x20
        step[starts - later] += 1
        np.subtract.at(step, ends, 1)
        stays = np.cumsum(step[:-1], dtype=np.int8) > 0
        places = np.concatenate([[0], np.cumsum(stays)])[block.offsets].tolist()
        kept = data[stays].tobytes()
        table = block.table.drop_columns("block")
        for name, values in (("n_words", np.diff(block.bounds)), ("n_removed", np.diff(removed))):
            table = table.append_column(name, pa.array(values, pa.int64()))
        return table.append_column("kept", pa.array([kept[a:b].decode() for a, b in zip(places, places[1:])], pa.string()))

    whole = docs.groupBy("block")
    listed = whole.applyInArrow(list_cores, "bucket int, block int, keys binary, several binary")
    shared = listed.groupBy("bucket").applyInArrow(find_shared, "block int, bucket int, keys binary")
    phrases = whole.cogroup(shared.groupBy("block")).applyInArrow(list_phrases, "bucket int, block int, keys binary, owners binary")
    earlier = phrases.groupBy("bucket").applyInArrow(find_first, "block int, keys binary")
    return whole.cogroup(earlier.groupBy("block")).applyInArrow(cut_out, f"{out}, n_words long, n_removed long, kept string")
