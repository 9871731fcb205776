"""Hashes of the words of whole Arrow text columns, without a Python string per word.

A word is a maximal run of bytes other than space and the controls 9 to 13, with
A-Z lower-cased. Its 64-bit hash is a difference of running sums over the column's
buffer, so any number of documents costs a few vectorised passes. Work proceeds in
segments of a few megabytes, cut between words, so memory stays bounded however
long a text is. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 2 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Also ASCII punctuation and controls, for words as their letters and digits alone.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


class Segment(NamedTuple):
    """Consecutive words: lower-cased bytes, word bounds in them, hashes, row of each word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes of all texts, offsets of each text); nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def powers(n: int, base: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def range_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, piece: int = 1 << 20) -> np.ndarray:
    """Hash of each range of ``data``, about ``piece`` bytes of it at a time; starts and ends ascend."""
    names = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, low + piece, side="right")))
        part = data[low : ends[end - 1]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * powers(len(part), _MULTIPLIER), dtype=np.uint64)])
        first = starts[at:end] - low
        names[at:end] = mix((sums[ends[at:end] - low] - sums[first]) * powers(len(part), _INVERSE)[first])
        at = end
    return names


def segments(texts: pa.Array | pa.ChunkedArray, limit: int = SEGMENT_BYTES, separator: np.ndarray = _SEPARATOR) -> Iterator[Segment]:
    raw, offsets = text_buffer(texts)
    up = down = np.zeros(0, np.uint64)
    at = 0
    while at < len(raw):
        end = min(len(raw), at + limit)
        while end < len(raw):
            gaps = np.flatnonzero(separator[raw[end : end + limit]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(len(raw), end + limit)
        data = _LOWER[raw[at:end]]
        if len(data) > len(up):
            up, down = powers(len(data), _MULTIPLIER), powers(len(data), _INVERSE)
        inside = np.concatenate([[False], ~separator[data], [False]])
        first = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        cut = np.zeros(len(data) + 1, bool)
        cut[first] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        cut[0] = False
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * up[: len(data)], dtype=np.uint64)])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield Segment(data, starts, ends, hashes, np.searchsorted(offsets, starts + at, side="right") - 1)
        at = end


def word_hashes(texts: pa.Array | pa.ChunkedArray, separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, bounds: row i has words bounds[i] to bounds[i + 1])."""
    parts = [(s.hashes, s.rows) for s in segments(texts, separator=separator)]
    hashes = np.concatenate([h for h, _ in parts]) if parts else np.zeros(0, np.uint64)
    rows = np.concatenate([r for _, r in parts]) if parts else np.zeros(0, np.int64)
    return hashes, np.searchsorted(rows, np.arange(len(texts) + 1))


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
