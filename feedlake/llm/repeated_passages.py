"""Suffix-array dedup: removes every byte that a long string covers which also starts earlier in the corpus.

Each string of ``length`` bytes has an anchor: the run of ``GRAM`` bytes in it with the smallest hash. Equal
strings have equal anchors, so only strings with the same anchor are compared. The strings around an anchor
are suffixes of one short block of text. Before any text moves, hashes tell which blocks repeat an earlier
one, and so are removed whole, and which anchors have different blocks: only these blocks are compared.
They are put in order by deep-shallow sorting: multikey quicksort on the first bytes, then blind tries for
those that still agree, of which mostly whole repeats are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.words import mix, range_hashes, slices

GRAM = 32
SHALLOW = 24  # bytes that multikey quicksort looks at
BLOCKS_AT_ONCE = 4_000
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _words(data: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes from each position on, as one number; zeros follow the data."""
    padded = np.zeros(len(data) + 160, np.uint8)
    padded[: len(data)] = data
    return np.ndarray(len(padded) - 7, order + "u8", padded, strides=(1,))


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, key, first start, last start)`` of the anchors of each text's strings of ``length`` bytes."""
    width = length - GRAM + 1
    eight, grams = _words(data, "<"), max(len(data) - GRAM + 1, 0)
    keys = mix(sum((eight[8 * k : 8 * k + grams] * _ODD[k] for k in range(4)), np.zeros(grams, np.uint64)))
    low = np.uint64(2**32 - 1)
    ranked = np.full(-(-max(grams, 1) // width) * width + width, 2**64 - 1, np.uint64)
    ranked[:grams] = keys & ~low | np.arange(grams, dtype=np.uint64)
    # The smallest of each window: of the end of one run of width and the beginning of the next.
    runs = ranked.reshape(-1, width)
    behind = np.minimum.accumulate(runs[:, ::-1], 1)[:, ::-1].ravel()
    ahead = np.minimum.accumulate(runs, 1).ravel()
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(text)) + np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes)
    chosen = (np.minimum(behind[start], ahead[start + width - 1]) & low).astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])])) if len(text) else np.zeros(0, int)
    ends = np.append(begins[1:], len(text))[: len(begins)] - 1
    # 48 bits of a key tell anchors apart well enough to find candidates, and take less room on their way.
    return text[begins], keys[chosen[begins]] & np.uint64((1 << 48) - 1), start[begins] - offsets[text[begins]], start[ends] - offsets[text[begins]]


def _split(group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, group)``: sorts by the keys within groups, and numbers the groups of equal keys."""
    order = np.lexsort((*keys[::-1], group))
    new = np.zeros(len(order), bool)
    for k in (group, *keys):
        new[1:] |= k[order][1:] != k[order][:-1]
    return order, np.cumsum(new)


def deep_shallow_sort(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(order, rank)`` of the strings of ``length`` bytes at ``starts``; equal strings share a rank.

    All groups take each step together. Multikey quicksort splits them by eight bytes at a time. Then each
    group with more than one string becomes a blind trie: the strings are compared with one of theirs, and
    the place and byte at which they leave it put them in order and in the subtrie they go on in.
    """
    eight = _words(data, ">")
    order, rank = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, 8):
        by, rank = _split(rank, eight[starts[order] + depth])
        order = order[by]
    # A rank leaves room for the ranks of its subgroups: renumbered after each step.
    open_ = np.ones(len(order), bool)
    while True:
        counts = np.bincount(rank)
        active = np.flatnonzero(open_ & (counts[rank] > 1))
        if not len(active):
            return order, rank
        group, member = rank[active], starts[order[active]]
        leader = member[np.searchsorted(group, group)]
        place, mine, its = np.full(len(active), length), np.zeros(len(active), np.int64), np.zeros(len(active), np.int64)
        going = np.arange(len(active))
        for depth in range(0, length, 8):
            a, b = eight[member[going] + depth], eight[leader[going] + depth]
            off = a != b
            left, a, b = going[off], a[off], b[off]
            apart = (63 - np.floor(np.log2((a ^ b).astype(np.float64))).astype(np.int64)) // 8
            apart = np.where((a ^ b) >> np.uint64(64 - 8) == 0, apart, 0)
            shift = (56 - 8 * apart).astype(np.uint64)
            wrong = (a >> shift) == (b >> shift)  # rounding put the highest differing bit one byte too high
            apart += wrong
            shift = (56 - 8 * apart).astype(np.uint64)
            place[left] = np.minimum(depth + apart, length)
            mine[left], its[left] = (a >> shift & np.uint64(255)).astype(np.int64), (b >> shift & np.uint64(255)).astype(np.int64)
            going = going[~off]
        whole = place >= length
        side = np.where(whole, 2 * length, np.where(mine < its, place, 4 * length - place))
        mine[whole] = 0
        by, fine = _split(group, side, mine)
        order[active] = order[active][by]
        open_[active] = ~whole[by]
        # New ranks: old groups keep their order, split ones take the order of their parts.
        sub = np.zeros(len(order), np.int64)
        sub[active] = fine
        _, rank = np.unique(rank * (len(order) + 1) + sub, return_inverse=True)


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches):
        text, keys, first, last = anchors(data, offsets, length)
        begin = offsets[text] + first
        hashes = range_hashes(data, begin, begin + last - first + length)
        spans = first * length + last - first  # one number for both: a block has fewer than ``length`` strings
        columns = [rows.column(0).take(pa.array(text)), rows.column(1).take(pa.array(text)), *(pa.array(c.view(np.int64)) for c in (spans, keys, hashes))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "same", "span", "key", "hash"])


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of the blocks that have to be compared."""
    for rows, data, offsets in slices(batches):
        text, keys, first, last = anchors(data, offsets, length)
        lists = rows.column(3)
        wanted = np.repeat(np.arange(rows.num_rows), np.diff(lists.offsets.to_numpy())) << 40 | lists.flatten().to_numpy()
        used = np.isin(text.astype(np.int64) << 40 | first, wanted)
        text, keys, first, last = text[used], keys[used], first[used], last[used]
        begin = offsets[text] + first
        whole = data.tobytes()
        found = [whole[a:b] for a, b in zip(begin.tolist(), (begin + last - first + length).tolist())]
        yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(text)), rows.column(1).take(pa.array(text)), pa.array(first.astype(np.int64)), pa.array(keys.view(np.int64)), pa.array(found, pa.binary())], ["id", "same", "at", "key", "block"])


def _covered(blocks: list[tuple], length: int) -> Iterator[tuple]:
    """``(id, same, from, to)`` of the bytes to remove in distinct blocks, given whole keys."""
    data, offsets = np.frombuffer(b"".join(b[4] for b in blocks), np.uint8), np.cumsum([0] + [len(b[4]) for b in blocks])
    windows = np.diff(offsets) - length + 1
    owner = np.repeat(np.arange(len(blocks)), windows)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    order, rank = deep_shallow_sort(data, offsets[owner] + inside, length)
    # Blocks are numbered by where they stand in the corpus.
    turn = np.empty(len(blocks), np.int64)
    turn[sorted(range(len(blocks)), key=lambda k: blocks[k][:3])] = np.arange(len(blocks))
    place = turn[owner[order]] * (int(windows.max()) + 1) + inside[order]
    first = np.full(int(rank.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, rank, place)
    again = order[place > first[rank]]
    again.sort()
    breaks = np.flatnonzero(np.diff(again) != 1) + 1
    breaks = np.union1d(breaks, np.flatnonzero(np.diff(owner[again])) + 1)
    for run in np.split(again, breaks) if len(again) else ():
        key, same, at = blocks[owner[run[0]]][:3]
        yield key, same, at + int(inside[run[0]]), at + int(inside[run[-1]]) + length


def _removals(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Compares the different blocks of each key; rows come by key."""
    waiting: list[tuple] = []
    out: list[tuple] = []

    def finish(rows: list[tuple]) -> None:
        if rows:
            out.extend(_covered(rows, length))

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("id", "same", "at", "key", "block"))):
            if len(waiting) >= BLOCKS_AT_ONCE and waiting[-1][3] != row[3]:
                finish(waiting)
                waiting = []
            waiting.append(row)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["id", "same", "from", "to"])
            out.clear()
    finish(waiting)
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["id", "same", "from", "to"])


def _cut(batches: Iterator[pa.RecordBatch], keep_text: bool) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches):
        out = []
        for i, spans in enumerate(rows.column(3).to_pylist()):
            whole = data[offsets[i] : offsets[i + 1]].tobytes()
            kept, end, removed, runs = [], 0, 0, 0
            for a, b in sorted((s["from"], s["to"]) for s in spans or ()):
                if a > end or not runs:
                    kept.append(whole[end:a])
                    runs += 1
                    end = a
                removed += max(b - end, 0)
                end = max(end, b)
            rest = b"".join([*kept, whole[end:]])
            out.append((len(whole), removed, runs, hashlib.sha256(rest).hexdigest(), rest.decode(errors="ignore") if keep_text else None))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(c, t) for c, t in zip(zip(*out), types))], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100, keep_text: bool = True) -> DataFrame:
    """``(<id_col>, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for each row.

    A byte of a text (in UTF-8) is removed when a string of ``length`` bytes covers it that also starts
    earlier: in a row with a smaller id, or before it in the same text. Strings don't cross texts and are
    judged on the texts as they were. ``n_spans`` counts the runs of removed bytes and ``kept`` is what is
    left, without characters that lost some of their bytes (null unless ``keep_text``). A null text is
    empty. Rows that share an id are in the order of a hash of their texts; those with the same text too
    count as one. A null id is smaller than any other. ``length`` must be over 32.
    """
    # Never null, so both joins below read the texts in the same way and share one shuffle of them.
    tie = F.coalesce(F.pmod(F.xxhash64("text"), F.lit(1 << 40)), F.lit(0))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.select("id", tie.alias("same"), "text")
    found = texts.mapInArrow(partial(_anchor_rows, length=length), "id long, same long, span long, key long, hash long").repartition("key")
    # Both uses of the ranked blocks read every column, so they share one shuffle.
    ranked = found.withColumn("turn", F.row_number().over(Window.partitionBy("key", "hash").orderBy("id", "same", "span")))
    start, strings = F.expr(f"span div {length}"), F.col("span") % length
    copies = ranked.where("turn > 1").select("id", "same", start.alias("from"), (start + strings + length).alias("to"))
    key = Window.partitionBy("key")
    differing = ranked.where("turn = 1").withColumn("n", F.count(F.lit(1)).over(key)).where("n > 1")
    places = differing.groupBy("id", "same").agg(F.collect_list(start).alias("places"))
    blocks = texts.join(places, ["id", "same"], "left").where("places is not null").mapInArrow(partial(_blocks, length=length), "id long, same long, at long, key long, block binary")
    blocks = blocks.repartition("key").sortWithinPartitions("key")
    removed = blocks.mapInArrow(partial(_removals, length=length), "id long, same long, from long, to long")
    spans = removed.unionByName(copies).groupBy("id", "same").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    cut = texts.join(spans, ["id", "same"], "left").mapInArrow(partial(_cut, keep_text=keep_text), "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
    return cut.withColumn("id", F.nullif("id", F.lit(-(2**63)))).withColumnRenamed("id", id_col)
