"""Benchmark decontamination: finds the passages of documents that repeat benchmark items.

A window as long as an item slides over each text. Windows get SimHash fingerprints; fingerprints within
a Hamming radius of an item's are found through blocks of bits, of which one must be nearly equal; and the
weighted similarity of the shingle sets decides. A window that shares too little weight with any item
cannot be similar to one and gets no fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.words import flat, shingles, slices, word_hashes

RADIUS = 23  # bits; of 8 blocks of 8 bits, one then differs in 2 bits at most
ITEMS_AT_ONCE = 20_000  # items sent to the tasks together; more items are searched in further passes
STRETCH = 8192  # window starts searched together, which bounds the memory that a long text takes
_NEAR = np.array([0, *(1 << b for b in range(8)), *((1 << a) | (1 << b) for a, b in combinations(range(8), 2))], np.uint8)


def bit_sums(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Running SimHash votes for each of 64 bits, from which every window's fingerprint follows."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.concatenate([np.zeros((1, 64)), np.cumsum(np.where(bits, weights[:, None], -weights[:, None]), 0)])


def fingerprints(summed: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` shingles from each start on, as 8 bytes each."""
    return np.packbits(summed[starts + size] > summed[starts] + 1e-9, axis=1)


def stretches(found: np.ndarray, reach: int) -> Iterator[tuple[int, int]]:
    """Ranges of shingles that hold every window of up to ``reach`` shingles with a found one among them."""
    at = np.flatnonzero(found)
    gaps = np.flatnonzero(np.diff(at) > 2 * reach)
    for first, last in zip(at[np.append(0, gaps + 1)].tolist(), at[np.append(gaps, -1)].tolist()):
        end = min(last + reach, len(found))
        for start in range(max(first - reach + 1, 0), end, STRETCH):
            yield start, min(start + STRETCH + reach - 1, end)


class ItemIndex:
    """The shingles, weights and fingerprints of a set of items, by the number of shingles."""

    def __init__(self, ids: list[int], texts: list[str], words: int) -> None:
        hashes, bounds = shingles(*word_hashes(*flat(pa.array(texts, pa.string()))), words)
        self.sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        self.known, held = np.unique(np.concatenate(self.sets) if self.sets else hashes, return_counts=True)
        self.rare = float(np.log1p(len(ids)))  # a shingle counts less the more items hold it
        self.weight = np.log1p(len(ids) / held)
        self.slots = np.zeros(1 << 20, bool)  # by the first 20 bits of known shingles
        self.slots[self.known >> np.uint64(44)] = True
        self.ids, self.sizes = ids, {}
        sizes, weights = np.diff(bounds), self.weigh(hashes)[1]
        self.reach = int(sizes.max(initial=0))
        for size in np.unique(sizes[sizes > 0]).tolist():
            items = np.flatnonzero(sizes == size)
            spans = [slice(a, a + size) for a in bounds[items].tolist()]
            prints = np.concatenate([fingerprints(bit_sums(hashes[s], weights[s]), np.zeros(1, int), size) for s in spans])
            held = np.zeros(len(self.known), bool)  # the shingles that items of this size have
            held[np.searchsorted(self.known, np.concatenate([hashes[s] for s in spans]))] = True
            near = []  # by block: the items whose block is nearly equal to each value, and where they begin
            for block in range(8):
                value = (prints[:, block, None] ^ _NEAR).ravel()
                owner = np.repeat(np.arange(len(items)), len(_NEAR))
                near.append((owner[np.argsort(value, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(value, minlength=256))])))
            self.sizes[size] = items, prints, held, near

    def weigh(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(is in an item, weight)`` of shingles."""
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        found = self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)
        return found, np.where(found, self.weight[at] if len(self.known) else 0.0, self.rare)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Which shingles an item has; most others are told by their first bits."""
        found = self.slots[hashes >> np.uint64(44)]
        found[found] = np.isin(hashes[found], self.known)
        return found

    def near_items(self, marks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """``(window, item)`` pairs within the radius, the nearest first."""
        items, prints, _, near = self.sizes[size]
        pairs = []
        for block, (owners, begin) in enumerate(near):
            first, last = begin[marks[:, block]], begin[marks[:, block].astype(int) + 1]
            counts = last - first
            window = np.repeat(np.arange(len(marks)), counts)
            pairs.append(window * len(items) + owners[np.arange(len(window)) + np.repeat(first - np.cumsum(counts) + counts, counts)])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(items))
        apart = np.bitwise_count(marks[window] ^ prints[item]).sum(1)
        order = np.argsort(apart, kind="stable")[: np.count_nonzero(apart <= RADIUS)]
        return window[order], items[item[order]]

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of a window's distinct shingles and an item's."""
        window = np.unique(window)
        both = self.weigh(np.intersect1d(window, self.sets[item], assume_unique=True))[1].sum()
        return float(both / (self.weigh(window)[1].sum() + self.weigh(self.sets[item])[1].sum() - both))

    def search(self, hashes: np.ndarray, least: float) -> Iterator[tuple[int, int, int, float]]:
        """``(item, first shingle, shingles, similarity)`` of the best window of each item in one text."""
        found, weights = self.weigh(hashes)
        if not found.any():
            return
        best: dict[int, tuple[float, int, int]] = {}
        if weights[found].sum() >= least / 2 * weights.sum():  # items longer than the text are compared with all of it
            mark = fingerprints(bit_sums(hashes, weights), np.zeros(1, int), len(hashes))
            for item in (i for size in self.sizes if size > len(hashes) for i in self.near_items(mark, size)[1].tolist()):
                alike = self.similarity(hashes, item)
                if alike >= least:
                    best[item] = alike, 0, len(hashes)
        for begin, end in stretches(found, self.reach):
            part, weight, known = hashes[begin:end], weights[begin:end], found[begin:end]
            held, whole = (np.concatenate([[0.0], np.cumsum(w)]) for w in (weight * known, weight))
            places, summed = np.searchsorted(self.known, part[known]), None
            for size, (_, _, own, _) in self.sizes.items():
                if size > len(part) or not own[places].any():
                    continue
                # Half the bound, as shingles that a window repeats count once in the similarity.
                starts = np.flatnonzero(held[size:] - held[:-size] >= least / 2 * (whole[size:] - whole[:-size]))
                if not len(starts):
                    continue
                summed = bit_sums(part, weight) if summed is None else summed
                for k, item in zip(*(x.tolist() for x in self.near_items(fingerprints(summed, starts, size), size))):
                    if item in best and best[item][0] > 1 - 1e-9:
                        continue
                    start = int(starts[k])
                    alike = self.similarity(part[start : start + size], item)
                    if alike >= least:
                        best[item] = max(best.get(item, (0.0, 0, 0)), (alike, -begin - start, size))
        for item, (alike, start, size) in best.items():
            yield self.ids[item], -start, size, alike


def _search(batches: Iterator[pa.RecordBatch], index, words: int, least: float) -> Iterator[pa.RecordBatch]:
    index = index.value
    for rows, data, offsets in slices(batches):
        found, per_text = word_hashes(data, offsets)
        hashes, bounds = shingles(found, per_text, words)
        hit = np.concatenate([[0], np.cumsum(index.holds(hashes))])[bounds]
        hits = [(i, *h) for i in np.flatnonzero(np.diff(hit)).tolist() for h in index.search(hashes[bounds[i] : bounds[i + 1]], least)]
        if hits:
            row, item, start, size, alike = zip(*hits)
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(row)), pa.array(item, pa.int64()), pa.array(start, pa.int64()), pa.array([n + words - 1 for n in size], pa.int64()), pa.array(alike, pa.float64())], ["id", "item_id", "start_word", "n_words", "similarity"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5, least: float = 0.8) -> DataFrame:
    """``(<id_col>, item_id, start_word, n_words, similarity)`` of each benchmark item in each document.

    An item is found where a window as long as it has a weighted Jaccard similarity of ``least`` or more
    over distinct shingles of ``shingle_words`` words (A to Z folded); the best window is given. A text that
    is shorter than an item is one window. Items that
    are null or empty, and documents without text, match nothing. An item shorter than a shingle is found
    in texts that consist of it. Rows that repeat an id are searched one by one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text != ''")
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("text != ''").distinct()
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).toArrow()
        index = spark.sparkContext.broadcast(ItemIndex(part["item"].to_pylist(), part["text"].to_pylist(), shingle_words))
        hits = texts.mapInArrow(partial(_search, index=index, words=shingle_words, least=least), "id long, item_id long, start_word long, n_words long, similarity double")
        found = hits if found is None else found.unionByName(hits)
    return found.withColumnRenamed("id", id_col)
