"""Language identification with a linear-chain conditional random field over words.

Words are labelled by their affixes, an inner n-gram and their whole form, with learned transitions
between neighbours, so a text that switches languages is labelled word by word. The forward-backward
algorithm gives each word's label probabilities; a text's language is the one with the largest sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.words import _KEEP, _LOWER, mix, range_hashes, slices, totals, word_bounds

BUCKETS = 1 << 18
CHAIN = 48  # words labelled together
_SIGN = re.compile(r"[^\W\d_]")  # letters, and numerals such as ½ and Ⅷ
_PLACES = mix(np.arange(1, 9, dtype=np.uint64))


def has_letter(text: str | None) -> bool:
    return any(m.group().isalpha() for m in _SIGN.finditer(text or ""))


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(features, per_text)``: eight hashed features of each word."""
    starts, ends, per_text = word_bounds(data, offsets)
    padded = np.zeros(len(data) + 16, np.uint8)
    padded[8:-8] = lower = _LOWER[data]
    eight = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    size = ends - starts
    keep = [_KEEP[np.minimum(size, n)] for n in (1, 2, 3, 4)]
    out = np.empty((len(starts), 8), np.uint64)
    for k in range(3):
        out[:, k] = eight[starts + 8] & keep[k + 1]
        out[:, k + 3] = eight[ends] >> np.uint64(8 * (6 - k))  # the last bytes, with a space or so before short words
    out[:, 6] = eight[np.maximum(starts, (starts + ends) // 2 - 1) + 8] & keep[2]
    out[:, 7] = range_hashes(lower, starts, ends)
    return (mix(out ^ _PLACES) & np.uint64(BUCKETS - 1)).astype(np.int64), per_text


def posteriors(emissions: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and expected transitions, of chains of equal length."""
    seen = np.exp(emissions - emissions.max(-1, keepdims=True))
    step = np.exp(transitions)
    forward, backward = np.empty_like(seen), np.empty_like(seen)
    forward[:, 0] = seen[:, 0] / seen[:, 0].sum(-1, keepdims=True)
    for t in range(1, seen.shape[1]):
        forward[:, t] = forward[:, t - 1] @ step * seen[:, t]
        forward[:, t] /= forward[:, t].sum(-1, keepdims=True)
    backward[:, -1] = 1.0
    for t in range(seen.shape[1] - 1, 0, -1):
        backward[:, t - 1] = (backward[:, t] * seen[:, t]) @ step.T
        backward[:, t - 1] /= backward[:, t - 1].sum(-1, keepdims=True)
    both = forward * backward
    pairs = forward[:, :-1, :, None] * step * (backward[:, 1:] * seen[:, 1:])[:, :, None]
    return both / both.sum(-1, keepdims=True), pairs / pairs.sum((-1, -2), keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, n_labels: int, epochs: int = 6, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """``(weights, transitions)`` from windows of equally many words, ``[window, word, feature]``, of one language each.

    Windows are chained in random pairs, so the transitions learn to hold a language and to leave it.
    """
    rng = np.random.default_rng(5)
    weights, transitions = np.zeros((BUCKETS, n_labels)), np.zeros((n_labels, n_labels))
    squares, eye = np.full(BUCKETS, 1e-6), np.eye(n_labels)
    for _ in range(epochs):
        order = rng.permutation(len(windows) // 2 * 2).reshape(-1, 2)
        for pairs in np.array_split(order, max(1, len(order) // 32)):
            features = windows[pairs].reshape(len(pairs), -1, windows.shape[2])
            truth = eye[np.repeat(labels[pairs], windows.shape[1], 1)]
            found, moves = posteriors(weights[features].sum(2), transitions)
            error = np.repeat((truth - found).reshape(-1, n_labels), windows.shape[2], 0)
            at, place = np.unique(features, return_inverse=True)
            change = np.stack([np.bincount(place.ravel(), error[:, k]) for k in range(n_labels)], 1)
            squares[at] += (change**2).sum(1)
            weights[at] += rate * change / np.sqrt(squares[at])[:, None]
            real = np.einsum("btj,btk->jk", truth[:, :-1], truth[:, 1:])
            transitions += 0.5 * ((real - moves.sum((0, 1))) / (len(pairs) * found.shape[1]) - 0.001 * transitions)
    return weights.astype(np.float32), transitions


def _windows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Up to three windows of each text, spread over it; a short text is repeated to fill one."""
    for rows, data, offsets in slices(batches):
        features, bounds = word_features(data, offsets)
        found, owner = [], []
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            for start in range(a, b, max(words, -(-(b - a) // 3))) if b > a else ():
                found.append(features[a + (np.arange(start - a, start - a + words) % (b - a))].ravel())
                owner.append(i)
        if found:
            flat_ids = pa.array(np.concatenate(found).astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * words * 8), flat_ids)
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(owner)), lists], ["lang", "features"])


def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    names, weights, transitions = model.value
    for rows, data, offsets in slices(batches):
        features, bounds = word_features(data, offsets)
        counts = np.diff(bounds)
        chains = -(-counts // CHAIN)
        first = np.cumsum(chains) - chains
        place = np.arange(len(features)) + np.repeat(first * CHAIN - bounds[:-1], counts)
        emissions = np.zeros((int(chains.sum()) * CHAIN, len(names)), np.float32)  # past a text's end, any label is as likely
        for k in range(features.shape[1]):
            emissions[place] += weights[features[:, k]]
        labels = ["und"] * rows.num_rows
        scores = np.zeros(rows.num_rows)
        if len(features) and names:
            found = posteriors(emissions.reshape(-1, CHAIN, len(names)), transitions)[0].reshape(-1, len(names))[place]
            shares = np.stack([totals(found[:, k], bounds) for k in range(len(names))], 1) / np.maximum(counts, 1)[:, None]
            texts = rows.column(1).to_pylist()
            for i, best in enumerate(shares.argmax(1).tolist()):
                if has_letter(texts[i]):
                    labels[i], scores[i] = names[best], min(float(shares[i, best]), 1.0)
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(labels), pa.array(scores)], ["id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", texts_a_language: int = 1500, words: int = 24) -> DataFrame:
    """``(<id_col>, lang_pred, score)``: the language of each row's text and its share of the text's words.

    Learns from ``labelled`` rows with a language: from up to ``texts_a_language`` texts of each, chosen by
    a hash of the id. A text without letters (or null) is ``und`` with score 0, and so is every text when
    nothing is labelled. Rows that repeat an id are handled one by one.
    """
    known = labelled.select(F.col(id_col).cast("long").alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text != ''")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = known.select("id", "lang").distinct().withColumn("turn", turn).where(F.col("turn") <= texts_a_language).drop("turn")
    sample = known.join(chosen, ["id", "lang"], "left_semi").select("lang", "text").mapInArrow(partial(_windows, words=words), "lang string, features array<int>").toArrow()
    names = sorted(set(sample["lang"].to_pylist()))
    model: tuple = (names, np.zeros((BUCKETS, max(len(names), 1)), np.float32), np.zeros((1, 1)))
    if names:
        # Sorted, so that the order in which tasks end doesn't matter.
        features = sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, words, 8)
        labels = np.searchsorted(names, sample["lang"].to_pylist())
        order = np.lexsort((features[:, 1, 7], features[:, 0, 7], labels))
        model = names, *train(features[order], labels[order], len(names))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(partial(_predict, model=model), "id long, lang_pred string, score double").withColumnRenamed("id", id_col)
