"""How surprising each text's words are to a modified Kneser-Ney model of all other texts' word pairs.

Every pair of neighbouring words in all texts is counted. The tables of pairs grow with the texts, so they
stay spread over the cluster: texts send their pairs to them, packed by blocks of texts, and get sums back.
Words are runs of letters and digits without case, numbered by a hash into 2**21 slots. What the model
knows of single words therefore has a fixed size and goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedlake.llm.words import range_hashes, slices, word_bounds

SLOTS = 1 << 21
BLOCK_WORDS = 1 << 22
PARTS = 64  # 8 ranges of first words by 8 of second words, so a frequent word's pairs lie in 8 parts
_RANGE = SLOTS // 8
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BETWEEN = np.arange(256) < 128
_BETWEEN[[*range(48, 58), *range(97, 123)]] = False

PACKED = "part int, bucket int, block long, n int, data binary"


def discounts(sizes: list[int]) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2 and more, given how many n-grams
    occur once, twice, three and four times."""
    sizes = [max(int(n), 1) for n in sizes]
    y = sizes[0] / (sizes[0] + 2 * sizes[1])
    return np.clip([0.0] + [k - (k + 1) * y * sizes[k] / sizes[k - 1] for k in (1, 2, 3)], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.85])


def _pack(*columns: np.ndarray) -> bytes:
    """Columns byte by byte, as the high bytes of small numbers compress to almost nothing."""
    planes = [c.view(np.uint8).reshape(len(c), c.itemsize).T.ravel() for c in columns]
    return pa.compress(np.concatenate(planes).tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int, *types: str) -> list[np.ndarray]:
    widths = [np.dtype(t).itemsize for t in types]
    planes, at, out = np.frombuffer(pa.decompress(data, n * sum(widths), codec="zstd"), np.uint8), 0, []
    for kind, width in zip(types, widths):
        out.append(np.ascontiguousarray(planes[at : at + n * width].reshape(width, n).T).view(kind).ravel())
        at += n * width
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(text keys, words in each text, entries)`` for blocks of texts. An entry holds a pair's bucket (10
    bits), its place there (32) and the text's number in the block (22)."""
    keys, counts, entries, texts, words = [], [], [], 0, 0
    for rows, data, offsets in slices(batches):
        data = _LOWER[data]
        starts, ends, per_text = word_bounds(data, offsets, _BETWEEN)
        second = np.maximum(range_hashes(data, starts, ends) >> np.uint64(43), np.uint64(1))
        first, n = np.concatenate([np.zeros(1, np.uint64), second])[:-1], np.diff(per_text)
        first[per_text[:-1][n > 0]] = 0  # a text's edge
        bucket = (first >> np.uint64(18)) << np.uint64(7) | second >> np.uint64(14)
        place = (first & np.uint64(_RANGE - 1)) << np.uint64(14) | second & np.uint64((1 << 14) - 1)
        number = np.repeat(np.arange(texts, texts + len(n), dtype=np.uint64), n)
        keys.append(rows.column(0).to_numpy())
        counts.append(n)
        entries.append(bucket << np.uint64(54) | place << np.uint64(22) | number)
        texts, words = texts + len(n), words + len(second)
        if words >= BLOCK_WORDS or texts >= 1 << 16:
            yield np.concatenate(keys), np.concatenate(counts), np.concatenate(entries)
            keys, counts, entries, texts, words = [], [], [], 0, 0
    if texts:
        yield np.concatenate(keys), np.concatenate(counts), np.concatenate(entries)


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's pairs by bucket, and one row (bucket -1) with the keys of its texts."""
    for number, (keys, counts, entries) in enumerate(_blocks(batches)):
        block = TaskContext.get().partitionId() << 32 | number
        entries, times = np.unique(entries, return_counts=True)
        texts, pairs = (entries & np.uint64((1 << 22) - 1)).astype("<u4"), entries >> np.uint64(22)
        bounds = np.searchsorted(pairs, np.arange(1025, dtype=np.uint64) << np.uint64(32))
        steps, times = np.diff(pairs, prepend=np.uint64(0)), times.astype("<u4")
        begins = bounds[:-1][np.diff(bounds) > 0]
        steps[begins] = pairs[begins]
        steps = steps.astype("<u4")  # drops the bucket
        out = [(block % PARTS, -1, block, len(keys), _pack(keys.astype("<i8"), counts.astype("<i8")))]
        for k in np.flatnonzero(np.diff(bounds)).tolist():
            a, b = bounds[k], bounds[k + 1]
            out.append((k >> 4, k, block, int(b - a), _pack(steps[a:b], texts[a:b], times[a:b])))
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["part", "bucket", "block", "n", "data"])


def _buckets(rows: Iterator[Row]) -> Iterator[tuple]:
    """For each bucket ``(its number, first words, second words, counts, run, order, times, texts by block)``:
    the distinct pairs with their counts, and for entries in ``order`` which pair each one is."""
    for bucket, group in groupby(rows, lambda r: r.bucket):
        if bucket < 0:
            continue
        places, texts, times = [], [], []
        for r in group:
            steps, numbers, n = _unpack(r.data, r.n, "<u4", "<u4", "<u4")
            places.append(np.cumsum(steps, dtype=np.uint64))
            texts.append((r.block, numbers))
            times.append(n)
        times = np.concatenate(times)
        merged = np.sort(np.concatenate(places) << np.uint64(32) | np.arange(len(times), dtype=np.uint64))
        order, places = (merged & np.uint64(2**32 - 1)).astype(np.int64), merged >> np.uint64(32)
        new = np.ones(len(places), bool)
        new[1:] = places[1:] != places[:-1]
        begins, places = np.flatnonzero(new), places[new].astype(np.int64)
        counts = np.add.reduceat(times[order].astype(np.int64), begins)
        first, second = (bucket >> 7) * _RANGE + (places >> 14), ((bucket & 127) << 14) + (places & ((1 << 14) - 1))
        yield bucket, first, second, counts, np.cumsum(new) - 1, order, times, texts


def _word_counts(rows: Iterator[Row]) -> Iterator[tuple[int, list[int], bytes]]:
    """For each part ``(part, pairs that occur 1 to 4 times, columns by word)``. The columns: how often a word
    comes first, in how many pairs of count 1, 2 and more, and how many different words it follows."""
    for part, group in groupby(_buckets(rows), lambda b: b[0] >> 4):
        often, words, sizes = np.zeros(_RANGE, np.int64), np.zeros((4, _RANGE), np.uint32), np.zeros(6, np.int64)
        for _, first, second, counts, *_ in group:
            begins = np.flatnonzero(np.diff(first, prepend=-1))
            at, low = first[begins] % _RANGE, second.min() % _RANGE >> 14 << 14
            often[at] += np.add.reduceat(counts, begins)
            for k in (1, 2, 3):
                words[k - 1, at] += np.add.reduceat(np.minimum(counts, 3) == k, begins, dtype=np.uint32)
            words[3, low : low + (1 << 14)] += np.bincount(second & ((1 << 14) - 1), minlength=1 << 14).astype(np.uint32)
            sizes += np.bincount(np.minimum(counts, 5), minlength=6)
        yield part, sizes[1:5].tolist(), _pack(often, *words)


def _model(parts: list[tuple[int, list[int], bytes]]) -> tuple:
    """``(times first, mass left to single words, words followed, discounts of pairs and of single words)``."""
    columns, sizes = np.zeros((5, SLOTS), np.int64), np.zeros(4, np.int64)
    for part, found, data in parts:
        here, (first, second) = _unpack(data, _RANGE, "<i8", *["<u4"] * 4), divmod(part, 8)
        columns[:4, first * _RANGE : (first + 1) * _RANGE] += here[:4]
        columns[4, second * _RANGE : (second + 1) * _RANGE] += here[4]
        sizes += found
    off = discounts(sizes)
    single = discounts([(columns[4] == k).sum() for k in (1, 2, 3, 4)])
    return columns[0].astype(np.float32), (off[1:] @ columns[1:4]).astype(np.float32), columns[4].astype(np.int32), off, single


def _sums(rows: Iterator[Row], model) -> Iterator[tuple[int, int | None, bytes]]:
    """``(block, None, summed surprise of its texts)`` from this part's pairs, and the blocks' own rows."""
    total, left, follows, off, single = model.value
    seen = int(follows.sum(dtype=np.int64))
    unseen = single[np.minimum(follows, 3)].sum() / SLOTS
    sums: dict[int, np.ndarray] = {}

    def pairs() -> Iterator[Row]:
        for r in rows:
            if r.bucket >= 0:
                yield r
            else:
                own.append((r.block, r.n, bytes(r.data)))

    own: list[tuple[int, int, bytes]] = []
    for _, first, second, counts, run, order, times, texts in _buckets(pairs()):
        mine = times[order]
        others = counts[run] - mine
        known = follows[second][run] - (others == 0)
        alone = (known - single[np.minimum(known, 3)] + unseen) / seen
        chance = (others - off[np.minimum(others, 3)] + left[first][run] * alone) / total[first][run]
        surprise = np.empty(len(order))
        surprise[order] = -np.log(chance) * mine
        at = 0
        for block, numbers in texts:
            found = np.bincount(numbers, surprise[at : at + len(numbers)])
            at += len(numbers)
            have = sums.get(block, found[:0])
            if len(have) < len(found):
                have = np.concatenate([have, np.zeros(len(found) - len(have))])
            have[: len(found)] += found
            sums[block] = have
    yield from own
    for block, found in sums.items():
        yield block, None, found.astype("<f4").tobytes()


def _by_text(rows: pa.Table) -> pa.Table:
    """``(key, surprise)`` of a block's texts: the mean over their words."""
    sizes, data = rows.column("n").to_pylist(), rows.column("data").to_pylist()
    at = next(k for k, n in enumerate(sizes) if n is not None)
    keys, counts = _unpack(data[at], sizes[at], "<i8", "<i8")
    total = np.zeros(len(keys))
    for k, n in enumerate(sizes):
        if n is None:
            found = np.frombuffer(data[k], "<f4")
            total[: len(found)] += found
    return pa.table({"key": keys, "surprise": total / np.maximum(counts, 1)})


def word_surprise(texts: DataFrame, key_col: str, text_col: str = "text") -> DataFrame:
    """``(key, surprise)``: the mean negative log-probability of a text's words, each given the word before it.

    A text's own occurrences of a pair are no evidence for that pair: it is judged by what the others
    hold. Texts without words have 0. Keys are longs; texts that share one must be equal, and give one row.
    """
    spark = texts.sparkSession
    packed = texts.select(F.col(key_col).alias("key"), F.col(text_col).alias("text")).mapInArrow(_send, PACKED)
    # Both passes below read the same shuffled rows.
    pairs = packed.repartitionById(PARTS, F.col("part")).sortWithinPartitions("bucket").rdd
    model = spark.sparkContext.broadcast(_model(pairs.mapPartitions(_word_counts).collect()))
    sums = spark.createDataFrame(pairs.mapPartitions(partial(_sums, model=model)), "block long, n int, data binary")
    return sums.groupBy("block").applyInArrow(_by_text, "key long, surprise double").groupBy("key").agg(F.max("surprise").alias("surprise"))
