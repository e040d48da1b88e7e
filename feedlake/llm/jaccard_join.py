"""N-gram Jaccard join: groups documents whose word-shingle sets are similar enough, with no pair lost.

Similar sets differ in few elements. Sizes are cut into bands, so the number of differing elements is
bounded within a band, and each set emits PartEnum signatures: the hash range of shingles is cut into
parts, and subsets of parts are enumerated such that two sets within the bound agree on at least one
subset. Only sets that share a signature are compared, on their whole shingle sets.

Sets that many others resemble would give a quadratic number of pairs. They are compared in two steps:
first each set with the smallest id among those that share a signature; then, once those links are
turned into components, sets of different components that share a signature. Before texts move, parity
sketches of about one bit an element rule out most pairs that only share a common passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.words import mix, shingles, slices, word_hashes
from feedlake.operators.graph import component_roots
from feedlake.storage import work_dir

SMALL = 8  # differing elements up to which a group of parts may hold one of them
SKETCH_WORDS = 8  # 64-bit words of a set's parity sketch
MARKS = 1 << 26  # bits of a bitmap of ids


def band_edges(percent: int, top: int = 1 << 40) -> np.ndarray:
    """Smallest set size of each band; the largest is the size below the next band's smallest."""
    edges = [1]
    while edges[-1] < top:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges, np.int64)


def differing(band: int, edges: np.ndarray, percent: int) -> int:
    """Most elements in which two similar sets can differ, the smaller one being of this band."""
    small = int(edges[band + 1]) - 1
    return (100 - percent) * (small + small * 100 // percent) // (100 + percent)


def spare_groups(k: int, smallest: int) -> int:
    """Groups of parts beyond those that ``k`` differing elements need: as many as are empty in nearly all sets of
    ``smallest`` elements or more."""
    spare = int(k > 0)
    while k > SMALL:
        parts = k + 1 + spare
        empty = parts * math.exp(-smallest / parts)
        if spare >= empty + 2 * math.sqrt(empty):
            break
        spare += 1 + k // 100
    return spare


def set_signatures(elements: np.ndarray, edges: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set, given as sorted distinct 64-bit hashes.

    The set meets smaller sets of the band below and larger ones of the band above, so it signs for its
    own band and the one below. With at most k differing elements, k // (b + 1) groups of parts at
    most hold more than b of them. One group more than that suffices, and of its 2 * b + 1 parts b + 1
    agree, so one of the enumerated subsets does. Spare groups make up for subsets that are empty in
    both sets. Two sets that both have more groups with empty subsets than spare ones may agree on nothing
    else, so they also sign what they then share: the places of two empty parts, or, for small sets, one
    of the first elements in hash order.
    """
    own = int(np.searchsorted(edges, len(elements), "right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements))])
    out = []
    for band in (own, own - 1) if own else (own,):
        k = differing(band, edges, percent)
        bearing = int(0 < k <= SMALL)
        spare = spare_groups(k, int(edges[band]))
        width = 2 * bearing + 1
        parts = (k // (bearing + 1) + 1 + spare) * width
        at = np.searchsorted(elements, (np.arange(parts) * (2.0**64 / parts)).astype(np.uint64))
        at = np.append(at, len(elements))
        inner, sizes = mix(np.diff(sums[at])).reshape(-1, width), np.diff(at).reshape(-1, width)
        subsets = np.array(list(combinations(range(width), bearing + 1)))
        place = np.arange(len(subsets), dtype=np.uint64) + np.uint64((band << 8 | bearing) << 40)
        named = np.zeros((len(inner), len(subsets)), np.uint64)
        filled = np.zeros(named.shape, np.int64)
        for c in range(bearing + 1):
            named = mix(named ^ inner[:, subsets[:, c]])
            filled += sizes[:, subsets[:, c]]
        named = mix(named ^ mix(place + (np.arange(len(inner), dtype=np.uint64) << np.uint64(12))[:, None]))
        empty = filled == 0
        out.append(named[~empty])
        if empty.any(1).sum() > spare:
            if bearing:
                shared = elements[: len(elements) * (100 - percent) // 100 + 1]
            else:
                one, other = np.triu_indices(empty.sum(), 1)
                shared = named[empty][one] * np.uint64(3) ^ named[empty][other]
            out.append(mix(mix(shared) ^ np.uint64(band << 8 | 2)))
    return np.concatenate(out)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to shared storage and read back: smaller than a checkpoint, and of a size that Spark knows
    when it chooses how to join it."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    hashes, bounds = shingles(*word_hashes(data, offsets), size)
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield np.unique(hashes[a:b])


def parity_sketch(elements: np.ndarray, bits: int = 64 * SKETCH_WORDS) -> np.ndarray:
    """Bits that tell, for each class of elements, whether the set has an odd number of them. Every
    differing bit of two sketches needs a differing element. ``bits`` is a power of two; one half of a sketch
    xor the other is the sketch of half the size."""
    odd = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches):
        found, sketches, parities = [], [], []
        for s in _sets(data, offsets, size):
            found.append((len(s), mix(s).sum(), mix(s ^ np.uint64(1)).sum()))
            sketches.append(parity_sketch(s))
            parities.append(parity_sketch(s, max(64 * SKETCH_WORDS, 1 << len(s).bit_length())).tobytes())
        n, a, b = (np.array(x) for x in zip(*found))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * SKETCH_WORDS), pa.array(np.concatenate(sketches)))
        columns = [pa.array(n.astype(np.int64)), pa.array(a.astype(np.uint64).view(np.int64)), pa.array(b.astype(np.uint64).view(np.int64)), lists, pa.array(parities, pa.binary())]
        yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["id", "n_shingles", "set_a", "set_b", "sketch", "parity"])


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sketches leave a link possible."""
    for batch in batches:
        kept = []
        for n, m, a, b in zip(*(batch.column(name).to_pylist() for name in ("n_a", "n_b", "parity_a", "parity_b"))):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            while len(a) != len(b):
                if len(a) > len(b):
                    a = a[: len(a) // 2] ^ a[len(a) // 2 :]
                else:
                    b = b[: len(b) // 2] ^ b[len(b) // 2 :]
            kept.append(int(np.bitwise_count(a ^ b).sum()) * (100 + percent) <= (n + m) * (100 - percent))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _sign(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    edges, seen = band_edges(percent), set()
    for rows, data, offsets in slices(batches):
        ids, signed, counts = rows.column(0), [], np.zeros(rows.num_rows, np.int64)
        for i, elements in enumerate(_sets(data, offsets, size)):
            # Copies of a set that this task has signed for meet it by their equal description.
            if len(elements) and ids[i].is_valid and (key := (len(elements), int(mix(elements).sum()))) not in seen:
                seen.add(key)
                signed.append(set_signatures(elements, edges, percent))
                counts[i] = len(signed[-1])
        if signed:
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.repeat(np.arange(len(counts)), counts))), pa.array((np.concatenate(signed) >> np.uint64(16)).view(np.int64))], ["id", "signature"])


def _compare(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches, "text_a"):
        left = _sets(data, offsets, size)
        links = []
        for one, data, offsets in slices(iter([rows]), "text_b"):
            for b in _sets(data, offsets, size):
                a = next(left)
                both = len(np.intersect1d(a, b, assume_unique=True))
                links.append(100 * both >= percent * (len(a) + len(b) - both))
        yield rows.select(["a", "b"]).filter(pa.array(links))


def _near_enough(a: str, b: str, percent: int) -> Column:
    """Whether two rows' short sketches and sizes leave a link possible."""
    apart = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return apart * (100 + percent) <= (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) * (100 - percent)


def id_marks(ids: DataFrame) -> Broadcast:
    """A bitmap of the values of ``ids``' column ``id``. Its size is fixed, so it may hold a few other ids too."""
    mark = F.col("id").bitwiseAND(F.lit(MARKS - 1)) + 1
    bitmap = ids.groupBy(F.bitmap_bucket_number(mark).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits")).toArrow()
    bits = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for bucket, part in zip(bitmap["bucket"].to_pylist(), bitmap["bits"].to_pylist()):
        bits[bucket - 1] = np.frombuffer(part, np.uint8)
    return ids.sparkSession.sparkContext.broadcast(bits.ravel())


def _filter_marked(batches: Iterator[pa.RecordBatch], marks: Broadcast, column: int, marked: bool) -> Iterator[pa.RecordBatch]:
    bits = marks.value
    for batch in batches:
        at = batch.column(column).fill_null(0).to_numpy(zero_copy_only=False) & (MARKS - 1)
        yield batch.filter(pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1) == marked))


def with_marks(docs: DataFrame, marks: Broadcast, id_col: str = "id", marked: bool = True) -> DataFrame:
    """The rows of ``docs`` whose id is marked, or the others. A join on the ids then moves no text without need."""
    return docs.mapInArrow(partial(_filter_marked, marks=marks, column=docs.columns.index(id_col), marked=marked), docs.schema)


def _linked(pairs: DataFrame, described: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough. Texts move only for pairs that their sketches leave possible."""
    x, y = described.select("id", "n_shingles", "sketch", "parity").alias("x"), described.select("id", "n_shingles", "sketch", "parity").alias("y")
    drawn = pairs.join(x, F.col("a") == F.col("x.id")).join(y, (F.col("b") == F.col("y.id")) & _near_enough("x", "y", percent))
    drawn = drawn.select("a", "b", F.col("x.n_shingles").alias("n_a"), F.col("y.n_shingles").alias("n_b"), F.col("x.parity").alias("parity_a"), F.col("y.parity").alias("parity_b"))
    possible = stored(drawn.mapInArrow(partial(_possible, percent=percent), "a long, b long"), "possible-pairs")
    texts = with_marks(docs, id_marks(possible.select(F.explode(F.array("a", "b")).alias("id"))))
    both = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")).join(possible, "a")
    both = both.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(partial(_compare, size=size, percent=percent), "a long, b long")


def _mixed(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """``(signature, id, component)`` of the signatures that sets of different components share, besides the
    smallest id, with which all others have been compared."""
    named = shared.where("id != pivot").join(roots, "id", "left").select("signature", "id", F.coalesce("component", "id").alias("component"))
    sharing = Window.partitionBy("signature")
    named = named.withColumn("low", F.min("component").over(sharing)).withColumn("high", F.max("component").over(sharing))
    return named.where("low < high").select("signature", "id", "component")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(<id_col>, n_shingles, component_id)`` for each row of ``docs``.

    Documents are linked when their sets of distinct ``shingle_words``-word shingles (A to Z folded) have
    at least ``percent`` per cent of their union in common; ``component_id`` is the smallest id that a
    document reaches over links. A text with fewer words is one shingle. A null or empty text has no
    shingle and no link, so it keeps its own id; so does a row without an id (null). Rows that repeat an
    id count as one document when links are followed. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = docs.mapInArrow(partial(_describe, size=shingle_words), "id long, n_shingles long, set_a long, set_b long, sketch array<long>, parity binary")
    described = stored(described, "shingle-sets")
    same = described.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("first"))
    copies = described.join(same, ["set_a", "set_b", "n_shingles"]).where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))

    signed = docs.mapInArrow(partial(_sign, size=shingle_words, percent=percent), "id long, signature long")
    sharing = Window.partitionBy("signature")
    shared = signed.withColumn("pivot", F.min("id").over(sharing)).withColumn("last", F.max("id").over(sharing))
    shared = stored(shared.where("pivot < last").drop("last"), "shared-signatures")

    nearest = stored(shared.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct(), "nearest-pairs")
    links = copies.unionByName(_linked(nearest, described, docs, shingle_words, percent)).checkpoint()
    roots = stored(component_roots(links, "a", "b").withColumnRenamed("node", "id"), "components")
    unsettled = _mixed(shared, roots).join(described.select("id", "n_shingles", "sketch"), "id")
    same = F.col("x.signature") == F.col("y.signature")
    rest = unsettled.alias("x").join(unsettled.alias("y"), same & (F.col("x.component") < F.col("y.component")) & _near_enough("x", "y", percent))
    rest = rest.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct().join(nearest, ["a", "b"], "left_anti")
    links = links.unionByName(_linked(rest, described, docs, shingle_words, percent)).checkpoint()
    roots = component_roots(links, "a", "b").withColumnRenamed("node", "id")
    return described.join(roots, "id", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
