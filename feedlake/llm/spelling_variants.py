"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

All words form a trie, held as a table: each node is the beginning of some word, with the letters that follow
it. A frontier of states ``(word, node, rest)`` goes down the trie level by level, one join a level. A state
starts on its word's own path, where one edit may be made: another letter, or a letter left out. From there on
the rest must match, and a state that reaches the end of a word has found a neighbour.

A neighbour shares either the first or the last half of a word's letters, so words also stand reversed in the
trie and edits are only made in the second half of either. That keeps the frontier away from the crowded top
of the trie. Words longer than ``DEEPEST`` letters, each of which would add levels, meet through hashes of
their text with one letter left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEEPEST = 40
END = "."  # stands behind each word; smaller than any letter

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for text in batch.column(0):
            # Bytes fold A to Z only.
            counts.update(_RUN.findall(text.as_py().encode().lower().decode()))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def count_words(docs: DataFrame, text_col: str = "text", letters: int = 5, least: int = 3) -> DataFrame:
    """``(word, n)``: runs of Latin letters, A to Z folded, of at least ``letters`` letters that occur ``least`` times."""
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text is not null")
    words = texts.mapInArrow(_count, "word string, n long").where(F.char_length("word") >= letters)
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _short_pairs(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: each pair of words one edit apart, once."""
    both = F.explode(F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("line")), F.struct(F.lit(True).alias("back"), F.reverse("word").alias("line"))))
    lines = words.where(F.char_length("word") <= DEEPEST).select(both.alias("l"), "n").select("l.back", F.concat("l.line", F.lit(END)).alias("line"), "n")
    size = F.char_length("line") - 1
    half = F.floor(size / 2)
    lines = lines.withColumn("size", size).withColumn("half", half).withColumn("first", F.when(F.col("back"), size - half).otherwise(half)).checkpoint()
    span = lines.agg(F.min("half"), F.max("size")).first()

    def letter(text: str, place: int) -> Column:
        return F.substring(text, place, 1)

    def moved_on(edges: Column, skip: int) -> Column:
        return F.transform(edges, lambda e: F.struct(e["letter"].alias("letter"), e["n"].alias("near_n"), F.lit(skip).alias("skip")))

    found, frontier = [], None
    for depth in range(span[0], span[1] + 1) if span[0] is not None else ():
        here = lines.withColumn("node", F.substring("line", 1, depth)).withColumn("rest", F.substring("line", depth + 1, DEEPEST + 1))
        edge = F.struct(letter("rest", 1).alias("letter"), letter("rest", 2).alias("next"), F.when(F.col("rest") == END, F.col("n")).alias("n"))
        edges = here.where((F.col("half") <= depth) & (F.col("size") >= depth)).groupBy("back", "node").agg(F.collect_set(edge).alias("edges"))
        states = here.where((F.col("first") <= depth) & (F.col("size") > depth)).select("back", "line", "n", "node", "rest", F.lit(False).alias("edited"))
        states = states if frontier is None else states.unionByName(frontier)
        at = states.join(edges, ["back", "node"])

        fresh, one, two, three = ~F.col("edited"), letter("rest", 1), letter("rest", 2), letter("rest", 3)
        # Of equal letters in a row only the last one is left out, so each pair is found once.
        last_of_run = one != F.when(F.col("back"), F.substring("node", -1, 1)).otherwise(two)
        other = F.filter("edges", lambda e: fresh & (e["next"] == two) & (e["letter"] > one))
        less = F.filter("edges", lambda e: fresh & last_of_run & (e["letter"] == two) & (e["next"] == three))
        same = F.filter("edges", lambda e: ~fresh & (e["letter"] == one) & (e["next"] == two))
        moves = F.concat(moved_on(other, 2), moved_on(less, 3), moved_on(same, 2))
        moved = at.select("back", "line", "n", "node", "rest", F.inline(moves))
        moved = moved.select("back", "line", "n", F.concat("node", "letter").alias("node"), F.expr("substring(rest, skip)").alias("rest"), F.lit(True).alias("edited"), "near_n").checkpoint()
        found.append(moved.where("near_n is not null"))
        frontier = moved.where("near_n is null").drop("near_n")
    if not found:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)

    def plain(name: str) -> Column:
        whole = F.regexp_replace(name, r"\.", "")
        return F.when(F.col("back"), F.reverse(whole)).otherwise(whole)

    return pairs.select(plain("line").alias("word"), "n", plain("node").alias("near"), "near_n")


def _gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each word with one letter left out (``place`` tells which), and of the whole word (-1)."""
    for batch in batches:
        for key, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
            summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * np.cumprod(np.full(len(letters), _STEP)))])
            gaps = np.append(summed[:-1] + (summed[-1] - summed[1:]) * _BACK, summed[-1]).view(np.int64)
            places = np.append(np.arange(len(letters)), -1)
            for at in range(0, len(gaps), 1 << 16):
                part = gaps[at : at + (1 << 16)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), key)), pa.array(part), pa.array(places[at : at + len(part)])], ["id", "gap", "place"])


def _long_pairs(words: DataFrame) -> DataFrame:
    """The pairs with a word of more than ``DEEPEST`` letters, once each."""
    long = words.where(F.char_length("word") >= DEEPEST).withColumn("id", F.xxhash64("word"))
    gaps = long.select("id", "word").mapInArrow(_gaps, "id long, gap long, place long")
    a, b = gaps.where("place >= 0").alias("a"), gaps.alias("b")
    meet = (F.col("a.gap") == F.col("b.gap")) & (F.col("a.id") != F.col("b.id"))
    other = a.join(b, meet & (F.col("a.place") == F.col("b.place")) & (F.col("a.id") < F.col("b.id")))
    less = a.join(b.where("place = -1"), meet)
    pairs = other.select("a.id", F.col("b.id").alias("near_id")).union(less.select("a.id", F.col("b.id").alias("near_id"))).distinct()
    pairs = pairs.join(long, "id").join(long.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n")), "near_id")
    beyond = F.greatest(F.char_length("word"), F.char_length("near")) > DEEPEST
    return pairs.where(beyond & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n")


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each of the distinct ``words`` (``word``, ``n``).

    Two words are near when one inserted, deleted or replaced letter turns one into the other. A word's
    ``form`` is its most frequent near word (ties: the first in code-point order), if that occurs at least
    ``ratio`` times as often (2 or more, so that forms can't go round in a circle); ``root`` is the end of the
    chain of forms, the word itself if it has none.
    """
    words = words.select("word", "n").checkpoint()
    pairs = _short_pairs(words).unionByName(_long_pairs(words))
    pairs = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best)
    formed = words.join(near, "word", "left").withColumn("better", -F.col("best.less") >= ratio * F.col("n"))
    formed = formed.select("word", F.when(F.col("better"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("better"), -F.col("best.less")).alias("form_n")).checkpoint()

    # Each round doubles the length of the chains that are followed.
    chains = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        chains = chains.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if chains.where("moved").isEmpty():
            break
        chains = chains.drop("moved")
    return formed.join(chains.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text_col: str = "text", letters: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """The variants (:func:`group_variants`) among the words of all texts (:func:`count_words`).

    Null and empty texts have no words; repeated rows count each time; other columns are ignored.
    """
    return group_variants(count_words(docs, text_col, letters, least), ratio)
