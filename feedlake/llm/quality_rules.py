"""Quality rules: word statistics, and the perplexity of modified Kneser-Ney models in language-specific bands.

The main model predicts each word from the one before it (see :mod:`feedlake.llm.word_pairs`). A second one
watches the spelling, as signs between letters make no unusual words: it predicts each character from the
three before it. Characters fold into 32 symbols (letters without case, one symbol each for accented letters,
digits, punctuation, other signs and the text's edge), so its at most 32**4 n-grams go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.word_pairs import discounts, word_surprise
from feedlake.llm.words import mix, range_hashes, shingles, slices, totals, window_starts, word_bounds

ORDER = 4
_EDGE = 31
_SYMBOL = np.full(256, 30, np.uint32)
_SYMBOL[[32, 9, 10, 11, 12, 13]] = 0
_SYMBOL[np.arange(65, 91)] = _SYMBOL[np.arange(97, 123)] = np.arange(1, 27)
_SYMBOL[np.arange(48, 58)] = 28
_SYMBOL[np.frombuffer(b".,;:'\"!?()-", np.uint8)] = 29
_SYMBOL[0xC0:] = 27
_SIGNS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80

SCORES = "id long, lang string, row long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, spelling double"


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(n-gram of each character, per_text)``; n-grams are packed five bits a symbol."""
    begins = ~_CONTINUES[data]
    chars = np.concatenate([[0], np.cumsum(begins)])[offsets]
    texts = len(offsets) - 1
    # Three edge symbols stand before each text.
    at = np.arange(chars[-1]) + np.repeat(np.arange(1, texts + 1) * (ORDER - 1), np.diff(chars))
    line = np.full(chars[-1] + texts * (ORDER - 1), _EDGE, np.uint32)
    line[at] = _SYMBOL[data[begins]]
    grams = line[at]
    for k in range(1, ORDER):
        grams |= line[at - k] << np.uint32(5 * k)
    return grams, chars


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(32**ORDER, np.int64)
    for _, data, offsets in slices(batches):
        counts += np.bincount(_grams(data, offsets)[0], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], ["gram", "n"])


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The model from highest-order counts: for each order, from one symbol up, sorted n-grams with their
    discounted probabilities and sorted contexts with the weight they leave to the order below."""
    levels = []
    for order in range(ORDER, 0, -1):
        off = discounts([(counts == k).sum() for k in range(1, 5)])[np.minimum(counts, 3)]
        contexts, place = np.unique(grams >> 5, return_inverse=True)
        total = np.bincount(place, counts)
        levels.append((grams, (counts - off) / total[place], contexts, np.bincount(place, off) / total))
        # Below the highest order, an n-gram counts by how many different symbols precede it.
        grams, counts = np.unique(grams & (32 ** (order - 1) - 1), return_counts=True)
    return levels[::-1]


def log_probabilities(model: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """Natural log-probability of the last symbol of every possible n-gram."""
    below = np.full(32, 1 / 32)
    for order, (grams, share, contexts, left) in enumerate(model, 1):
        weight = np.ones(32 ** (order - 1))
        weight[contexts] = left
        here = np.repeat(weight, 32) * (np.tile(below, 32) if order > 1 else below)
        here[grams] += share
        below = here
    return np.log(below).astype(np.float32)


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    table = log_probabilities(model.value)
    for rows, data, offsets in slices(batches):
        starts, ends, words = word_bounds(data, offsets)
        chars = totals((~_CONTINUES[data]).astype(np.int8), np.stack([starts, ends], 1).ravel())[::2] if len(starts) else np.zeros(0, np.int64)
        hashes, runs = shingles(range_hashes(data, starts, ends), words, 3, short=False)
        first, _ = window_starts(words, 3)
        keys = mix(hashes ^ np.repeat(np.arange(rows.num_rows, dtype=np.uint64) << np.uint64(20), np.diff(runs)))
        order = np.argsort(keys)
        twin = np.zeros(len(keys), bool)
        equal = keys[order][1:] == keys[order][:-1]
        twin[order[1:][equal]] = twin[order[:-1][equal]] = True
        repeated = np.zeros(len(starts), bool)
        for k in range(3):
            repeated[first[twin] + k] = True
        whole, copies = data.tobytes(), []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            lines = [x for x in whole[a:b].split(b"\n") if x.strip()]
            copies.append(len(lines) - len(set(lines)))
        grams, per_text = _grams(data, offsets)
        surprise = -totals(table[grams], per_text) / np.maximum(np.diff(per_text), 1)
        columns = [np.diff(words), totals(chars, words), totals(_SIGNS[data].astype(np.int8), offsets), np.array(copies), totals(repeated, words), surprise]
        yield pa.RecordBatch.from_arrays([*rows.columns[:3], *(pa.array(c.astype(np.int64 if k < 5 else np.float64)) for k, c in enumerate(columns))], ["id", "lang", "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "spelling"])


def _within(scored: DataFrame, column: str, width: float, least: float) -> DataFrame:
    """``(band, <column>_middle, <column>_reach)``: the median of texts that pass the base rules, and ``width``
    times the median distance from it (``least`` at least)."""
    middle, passed = f"{column}_middle", scored.where(~F.col("base_failed"))
    middles = passed.groupBy("band").agg(F.percentile_approx(column, 0.5, 10000).alias(middle))
    spread = F.percentile_approx(F.abs(F.col(column) - F.col(middle)), 0.5, 10000)
    return passed.join(F.broadcast(middles), "band").groupBy("band", middle).agg(F.greatest(spread * width, F.lit(least)).alias(f"{column}_reach"))


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", width: float = 8.0, least_width: float = 0.05, word_width: float = 5.0, least_word_width: float = 1.0
) -> DataFrame:
    """``(<id_col>, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, log_perplexity,
    base_failed, kept)`` for each row.

    A text fails the base rules with fewer than 50 words, or when over half of its words lie in
    three-word runs that it holds more than once. Among the others, one is rejected when its
    log-perplexity a word lies above its language's band: the median plus ``word_width`` times the median
    distance from it (``least_word_width`` at least). Copies are predictable, so low values reject nothing.
    One is also rejected when the log-perplexity of its spelling lies ``width`` such distances (``least_width``
    at least) to either side. Null and empty texts have no words and fail. Rows without a language share a
    band. Rows that repeat an id are judged one by one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(lang_col).cast("string").alias("lang"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"), F.col(text_col).alias("text"))
    counts = texts.select("text").mapInArrow(_count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counted = counts.toArrow().sort_by("gram")
    model = docs.sparkSession.sparkContext.broadcast(kneser_ney(counted["gram"].to_numpy().astype(np.int64), counted["n"].to_numpy()))
    words = word_surprise(texts, "row").toDF("row", "log_perplexity")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = texts.mapInArrow(partial(_score, model=model), SCORES).join(words, "row", "left")
    scored = scored.withColumn("base_failed", failed).withColumn("band", F.coalesce("lang", F.lit(""))).checkpoint()
    bands = _within(scored, "log_perplexity", word_width, least_word_width).join(_within(scored, "spelling", width, least_width), "band")
    usual = F.col("log_perplexity") <= F.col("log_perplexity_middle") + F.col("log_perplexity_reach")
    spelt = F.abs(F.col("spelling") - F.col("spelling_middle")) <= F.col("spelling_reach")
    judged = scored.join(F.broadcast(bands), "band", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(usual & spelt, F.lit(True)))
    return judged.select(F.col("id").alias(id_col), "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity", "base_failed", "kept")
