"""Whole texts as flat byte arrays: words, word hashes and shingles computed for many texts at once.

Texts arrive as Arrow batches. Each batch is cut into slices of about ``SLICE_BYTES`` of text (a longer
single text is a slice of its own), so the arrays derived from a slice stay small whatever the batch.
A word is a run of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.random.default_rng(11).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string array: text i is ``bytes[offsets[i]:offsets[i + 1]]``; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row ranges of the batches holding about ``limit`` bytes of text, each with its flat text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = flat(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
            at = to


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, per_text)``: each word's byte range, and where each text's words begin. ``between``
    marks the bytes that part words."""
    word = ~between[data]
    edge = np.empty(len(data) + 1, bool)  # a word may begin or end before this byte
    edge[0] = edge[-1] = True
    if len(data):
        edge[1:-1] = word[1:] != word[:-1]
    edge[offsets] = True
    at = np.flatnonzero(edge)
    inside = word[at[:-1]] if len(data) else np.zeros(0, bool)
    starts, ends = at[:-1][inside], at[1:][inside]
    return starts, ends, np.searchsorted(starts, offsets)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, eight bytes at a time."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) ^ (eight[starts] & _KEEP[np.minimum(left, 8)]) * _ODD[0])
    more = np.flatnonzero(left > 8)
    at = 8
    while len(more):
        rest = left[more] - at
        out[more] = mix(out[more] * _ODD[1] ^ eight[starts[more] + at] & _KEEP[np.minimum(rest, 8)])
        more = more[rest > 8]
        at += 8
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, per_text)`` of every word in order; ``lower`` folds A to Z."""
    starts, ends, per_text = word_bounds(data, offsets)
    return range_hashes(_LOWER[data] if lower else data, starts, ends), per_text


def window_starts(per_text: np.ndarray, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(first, per_text)``: the first word of every run of ``size`` words within a text. With ``short``,
    a text with fewer words has one run."""
    counts = np.diff(per_text)
    made = np.where(counts >= size, counts - size + 1, (counts > 0) & short)
    bounds = np.concatenate([[0], np.cumsum(made)])
    return np.arange(bounds[-1]) + np.repeat(per_text[:-1] - bounds[:-1], made), bounds


def shingles(words: np.ndarray, per_text: np.ndarray, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, per_text)`` of the runs of ``size`` words; with ``short``, a text with fewer words
    gives its whole sequence as one shingle."""
    first, bounds = window_starts(per_text, size, short)
    length = np.repeat(np.minimum(np.diff(per_text), size), np.diff(bounds))
    out = length.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    whole = len(length) == 0 or length.min() == size
    for k in range(size):
        part = padded[first + k]
        out += (part if whole else np.where(k < length, part, np.uint64(0))) * _ODD[2 + k]
    return mix(out), bounds


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds."""
    summed = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return summed[bounds[1:]] - summed[bounds[:-1]]
