"""Collocations: phrases whose words occur together far more often than apart, for each language.

Phrases are counted over all texts. Their counts then stand in two sorted streams: in prefix order every
phrase follows its own leading parts, in suffix order its trailing parts. One pass over each stream gives a
phrase the counts of its parts and shows which phrases hardly occur outside a longer one; a merge join of the
two streams brings both sides together, so no table of counts is held in memory.

A phrase can only be frequent when all pairs of neighbouring words in it are. A first scan therefore counts
hashed words and pairs, and marks the frequent ones in a bitmap of fixed size. The second scan counts the
phrases made of marked pairs as text. The bitmap may mark too much, never too little, so it saves work and
leaves results alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.words import _LOWER, mix, range_hashes, slices, word_bounds

LONGEST = 4  # words
SLICE = 2 << 20  # bytes of text whose counts are added up before they leave a task
MARKS = 1 << 27  # bits of the bitmap
SHARDS = 8  # parts into which phrases with the same first word are dealt

_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_GAP = np.isin(np.arange(256), [32, 9])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(lang, bytes, starts, ends, hashes, pairs)`` of the words of many texts; ``pairs`` tells which words
    have a next one in the same piece. Words of a piece are one space apart."""
    for batch in batches:
        langs = batch.column(0)
        for lang in langs.unique().to_pylist():
            for _, data, offsets in slices(iter([batch.filter(pc.equal(langs, lang))]), limit=SLICE):
                gap = _GAP[data]
                kept = np.ones(len(data), bool)
                kept[1:] = ~(gap[1:] & gap[:-1])
                data, offsets = np.where(gap, np.uint8(32), _LOWER[data])[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]
                starts, ends, per_text = word_bounds(data, offsets, _BREAK | _GAP)
                piece = np.cumsum(_BREAK[data])[starts] + np.repeat(np.arange(len(per_text) - 1), np.diff(per_text))
                seed = range_hashes(np.frombuffer(lang.encode(), np.uint8), np.array([0]), np.array([len(lang.encode())]))
                yield lang, data, starts, ends, mix(range_hashes(data, starts, ends) ^ seed), np.append(piece[1:] == piece[:-1], False)[: len(starts)]


def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes * np.uint64(3) ^ np.append(hashes[1:], np.uint64(0)))[: len(hashes)]


def _count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, _, _, hashes, paired in _words(batches):
        grams, counts = np.unique(np.concatenate([hashes, _pair_hashes(hashes)[paired]]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])


def _count_phrases(batches: Iterator[pa.RecordBatch], marks) -> Iterator[pa.RecordBatch]:
    bits = marks.value

    def marked(hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(MARKS - 1)
        return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1

    for lang, data, starts, ends, hashes, paired in _words(batches):
        whole, pairs = data.tobytes(), paired & marked(_pair_hashes(hashes))
        phrases, sizes, counts = [b""], [0], [len(starts)]
        chosen = marked(hashes)
        for size in range(1, LONGEST + 1):
            first = np.flatnonzero(chosen)
            found = Counter(map(whole.__getitem__, map(slice, starts[first].tolist(), ends[first + size - 1].tolist())))
            phrases += found.keys()
            counts += found.values()
            sizes += [size] * len(found)
            # A longer phrase needs one more marked pair behind it.
            chosen = pairs.copy() if size == 1 else chosen & np.append(pairs[size - 1 :], np.zeros(size - 1, bool))[: len(pairs)]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())], ["lang", "phrase", "size", "n"])


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30) -> DataFrame:
    """``(lang, phrase, size, n)``: how often each phrase of 1 to 4 words occurs, if at least ``least`` times.
    The row of size 0 holds the number of all words."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    frequent = texts.mapInArrow(_count_hashes, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    mark = F.col("gram").bitwiseAND(F.lit(MARKS - 1)) + 1
    bitmap = frequent.groupBy(F.bitmap_bucket_number(mark).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits")).toArrow()
    bits = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for bucket, part in zip(bitmap["bucket"].to_pylist(), bitmap["bits"].to_pylist()):
        bits[bucket - 1] = np.frombuffer(part, np.uint8)
    marks = docs.sparkSession.sparkContext.broadcast(bits.ravel())
    counted = texts.mapInArrow(partial(_count_phrases, marks=marks), "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def _stream(counts: DataFrame, words: Column, parts: str) -> DataFrame:
    """Phrases with the counts of their leading parts of 1, 2 and 3 ``words``, read off the sorted stream.

    Between a phrase and its leading part, the stream holds only phrases that begin with that part too. Phrases
    with the same first word are dealt over several streams, which all hold the count of that word.
    """
    everywhere = F.array(*(F.lit(k) for k in range(SHARDS)))
    shard = F.when(F.col("size") == 1, everywhere).otherwise(F.array(F.pmod(F.xxhash64(F.get("words", F.lit(1))), F.lit(SHARDS)).cast("int")))
    dealt = counts.withColumn("words", words).withColumn("shard", F.explode(shard))
    order = Window.partitionBy("lang", F.col("words")[0], "shard").orderBy("words").rowsBetween(Window.unboundedPreceding, 0)
    last = [F.last(F.when(F.col("size") == k, F.col("n")), ignorenulls=True).over(order) for k in range(1, LONGEST)]
    return dealt.withColumn(parts, F.array(*last)).where("size > 1").drop("words", "shard")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, inside: int = 80, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of 2 to 4 words.

    Texts fold A to Z and break into pieces at ``.,;:!?`` and line ends; a phrase lies within a piece. Of the
    ways to cut a phrase in two, the one with the lowest ``score = floor(2000000 * a / (l + r))`` counts, ties
    to the shortest first part: ``a``, ``l`` and ``r`` are the counts of the phrase and its two parts, ``n`` is
    the number of all words. Phrases with fewer than ``least`` occurrences are left out, and so are those of
    which ``inside`` per cent or more lie within one longer phrase. Ties in score go to the more frequent
    phrase, then to the first one in byte order. Null texts are empty; rows without a language are ``und``.
    Repeated rows count each time. Other columns are ignored.
    """
    counts = phrase_counts(docs, text_col, lang_col, least).checkpoint()
    phrases, words = counts.where("size > 0"), F.split("phrase", " ")
    leading, trailing = _stream(phrases, words, "leading"), _stream(phrases, F.reverse(words), "trailing")

    def held(stream: DataFrame, parts: str, shorter: Column) -> DataFrame:
        most = 100 * F.col("n") >= inside * F.col(parts)[F.col("size") - 2]
        return stream.where((F.col("size") > 2) & most).select("lang", F.array_join(shorter, " ").alias("phrase"))

    within = held(leading, "leading", F.slice(words, 1, F.col("size") - 1)).unionByName(held(trailing, "trailing", F.slice(words, 2, F.col("size") - 1)))
    both = leading.join(trailing.select("lang", "phrase", "trailing").hint("merge"), ["lang", "phrase"]).join(within.hint("merge"), ["lang", "phrase"], "left_anti")
    cuts = []
    for k in range(1, LONGEST):
        left, right = F.col("leading")[k - 1], F.get("trailing", F.col("size") - (k + 1))
        score = F.call_function("div", F.col("n").cast("decimal(19,0)") * F.lit(2_000_000), (left + right).cast("decimal(20,0)"))
        cuts.append(F.when(F.col("size") > k, F.struct(score.alias("score"), F.lit(k).alias("cut"), left.alias("l"), right.alias("r"))))
    scored = both.withColumn("best", F.array_min(F.array(*cuts)))
    totals = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("n"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", F.col("n").alias("a"), "best.l", "best.r", F.col("words").alias("n"), "best.score")
