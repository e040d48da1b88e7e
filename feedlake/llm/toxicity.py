"""Toxicity scores from averaged subword embeddings under a linear softmax.

A word is the bag of its character n-grams, so a misspelt or inflected word shares most vectors with the
one that was learned. Embeddings and softmax are trained together. A few words make a long text toxic, but
one such word may stand in any text. So texts are cut into short runs of words, and a text's bag holds the n-grams
of its most toxic runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.words import _KEEP, _LOWER, flat, mix, slices, word_bounds

BUCKETS = 1 << 18
RUN = 3  # words
RUNS = 3  # that speak for a text
_FOLD = _LOWER.copy()
_FOLD[[c for c in range(128) if not chr(c).isalnum()]] = 32


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(n-grams, word of each, per_text)``: hashed n-grams of 3 to 5 bytes of each word with its borders."""
    texts = len(offsets) - 1
    line = np.full(len(data) + texts + 9, 32, np.uint8)  # a space before each text, and some behind
    line[np.arange(len(data)) + np.repeat(np.arange(1, texts + 1), np.diff(offsets))] = _FOLD[data]
    starts, ends, per_text = word_bounds(line[: len(data) + texts + 1], np.append(offsets[:-1] + np.arange(texts), len(data) + texts))
    eight = np.ndarray(len(line) - 7, "<u8", line, strides=(1,))
    sizes = ends - starts + 2
    owner = np.repeat(np.arange(len(starts)), sizes)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values, room = eight[np.repeat(starts - 1, sizes) + inside], np.repeat(sizes, sizes) - inside
    grams, owners = [], []
    for n in (3, 4, 5):
        fits = room >= n
        grams.append(mix(values[fits] & _KEEP[n] ^ np.uint64(n << 56)) & np.uint64(BUCKETS - 1))
        owners.append(owner[fits])
    return np.concatenate(grams).astype(np.int64), np.concatenate(owners), per_text


def runs_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(n-grams, run of each, bounds)``: runs number through all texts; text i has those from ``bounds[i]`` on."""
    grams, word, words = subwords(data, offsets)
    bounds = np.concatenate([[0], np.cumsum(-(-np.diff(words) // RUN))])
    text = np.repeat(np.arange(len(words) - 1), np.diff(words))
    run = bounds[:-1][text] + (np.arange(words[-1]) - words[:-1][text]) // RUN
    return grams, run[word], bounds


def top_runs(grams: np.ndarray, run: np.ndarray, bounds: np.ndarray, worth: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(runs, text of each, their summed worth, their n-grams)`` of each text's ``RUNS`` highest runs."""
    runs = int(bounds[-1])
    total, counts = np.bincount(run, worth[grams], runs), np.bincount(run, minlength=runs)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((-total / np.maximum(counts, 1), text))
    top = order[np.arange(runs) - bounds[:-1][text] < RUNS]
    return top, text[top], total[top], counts[top]


def text_scores(data: np.ndarray, offsets: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """The average worth of the n-grams in each text's highest runs; -inf for a text without words."""
    grams, run, bounds = runs_of(data, offsets)
    _, text, total, counts = top_runs(grams, run, bounds, worth)
    texts = len(bounds) - 1
    number = np.bincount(text, counts, texts)
    return np.where(number > 0, np.bincount(text, total, texts) / np.maximum(number, 1), -np.inf)


def train(texts: list[str], labels: np.ndarray, size: int = 8, rounds: int = 20, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """``(worth of each n-gram, bias)``. A softmax over an average of embeddings is itself an average, of
    each n-gram's own share, so embeddings and weights fold into one number an n-gram.

    Every round takes each text's highest runs, and as many random ones of texts that aren't toxic. Steps and
    weights are bounded: an n-gram that fills many texts would otherwise overshoot further each time.
    """
    rng = np.random.default_rng(7)
    embeddings, softmax, bias = rng.normal(0, 0.1, (BUCKETS, size)), rng.normal(0, 0.5, (size, 2)), np.zeros(2)
    data, offsets = flat(pa.array(texts, pa.string()))
    parts = []
    for at in range(0, len(texts), 250):
        own = offsets[at : at + 251]
        parts.append((*runs_of(data[own[0] : own[-1]], own - own[0]), labels[at : at + 250]))
    for _ in range(rounds):
        for grams, run, bounds, truth in parts:
            texts_here, runs = len(truth), int(bounds[-1])
            worth = embeddings @ (softmax[:, 1] - softmax[:, 0])
            top, text, _, _ = top_runs(grams, run, bounds, worth)
            clean = np.flatnonzero((truth == 0) & (np.diff(bounds) > 0))
            drawn = bounds[clean][:, None] + (rng.random((len(clean), RUNS)) * np.diff(bounds)[clean][:, None]).astype(np.int64)
            for chosen, owner in ((top, text), (drawn.ravel(), np.repeat(clean, RUNS))):
                text_of = np.full(runs, -1)
                text_of[chosen] = owner
                of = text_of[run]
                gram, of = grams[of >= 0], of[of >= 0]
                counts = np.bincount(of, minlength=texts_here)
                total = np.maximum(counts, 1)[:, None]
                mean = np.stack([np.bincount(of, embeddings[gram, k], texts_here) for k in range(size)], 1) / total
                logits = mean @ softmax + bias
                shares = np.exp(logits - logits.max(1, keepdims=True))
                error = (np.eye(2)[truth] - shares / shares.sum(1, keepdims=True)) * (counts > 0)[:, None]
                back = (error @ softmax.T)[of]
                for k in range(size):
                    embeddings[:, k] += np.clip(rate * np.bincount(gram, back[:, k], BUCKETS), -1, 1)
                softmax += rate * mean.T @ error / texts_here
                softmax /= max(1, np.linalg.norm(softmax) / 3)
                bias += rate * error.mean(0)
    return (embeddings @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    worth, bias = model.value
    for rows, data, offsets in slices(batches):
        best = np.maximum(text_scores(data, offsets, worth), -50.0)
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(1 / (1 + np.exp(-np.clip(best + bias, -50, 50))))], ["id", "score"])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", texts_a_label: int = 2000, longest: int = 50_000) -> DataFrame:
    """``(<id_col>, score)``: from 0 to 1, how likely each row's text is toxic.

    ``labels`` (``id_col``, ``label_col``) tells which of ``docs`` are toxic (1) or not (0). Learns from up to
    ``texts_a_label`` texts of each label, chosen by a hash of the id, of at most ``longest`` characters; only the
    chosen texts leave their tasks. Scores whole texts of any length. Null texts and texts without words score
    near 0; without any toxic text to learn from, all do. Rows that repeat an id are scored one by one, and the
    model learns from one of them.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    fitting = rows.select("id", F.length("text").between(1, longest).alias("fits")).where("fits").select("id").distinct()
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).distinct().join(fitting, "id")
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(texts_a_label) for k in (0, 1)]
    samples = rows.where(F.length("text").between(1, longest)).join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")
    samples = samples.groupBy("id", "label").agg(F.min("text").alias("text")).orderBy(F.xxhash64("id"), "id", "label").toArrow()
    labelled = samples["label"].to_numpy().astype(int)
    model = train(samples["text"].to_pylist(), labelled) if labelled.any() else (np.zeros(BUCKETS, np.float32), -50.0)
    model = docs.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(partial(_score, model=model), "id long, score double").withColumnRenamed("id", id_col)
