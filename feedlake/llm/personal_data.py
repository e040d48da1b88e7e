"""Personal data in texts: exact patterns, and a semi-Markov conditional random field for what they miss.

The field scores whole candidate spans (their digits, signs, letters and neighbours) and chooses span
boundaries and kinds jointly, for spans of a bounded number of tokens. It learns from spans that the
patterns find, some of them rewritten the way people disguise or shorten such data.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
LONGEST = 15  # tokens of a span
WINDOW = 100  # tokens that are divided into spans together
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are taken whole, so a run is looked at once; a match can't begin inside one that failed.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_AT = re.compile(r"(?<!\S)at(?!\S)", re.IGNORECASE)
_SPELLED = re.compile(r"(?<!\S)(at)\s{1,2}[A-Za-z0-9-]++\.[A-Za-z0-9]", re.IGNORECASE)
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_")
_WORD = re.compile(r"\S+")
_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @: the name reaches back to the last character it can't hold."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of what the patterns find, by kind in the order of ``KINDS``, then by start."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _features(span: str, before: str, after: str) -> list[int]:
    """Numbers of the features that hold for a whole span."""
    digits = _digits(span)
    groups = re.findall(r"[0-9]+", span)
    letters = sum(c.isalpha() for c in span)
    checks = [
        True, "@" in span, "(" in span, span.startswith("+"), span.count(".") == 3, "." in span, "-" in span, " " in span, letters > 0, letters > 3,
        span.count("(") == span.count(")"), bool(groups) and all(int(g[-9:]) <= 255 for g in groups), len(digits) in (13, 14, 15, 16, 19) and luhn(digits),
        not span[-1].isalnum(), not (span[0].isalnum() or span[0] in "+("), before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in tuple("+@.=\"'-"), after[:1] in tuple("@-\"'"),
        bool(_AT.search(span)), "=" in span or '"' in span, bool(re.search(r"[0-9][A-Za-z]|[A-Za-z][0-9]", span)),
    ]
    return [i for i, holds in enumerate(checks) if holds] + [22 + min(len(digits), 20), 43 + min(len(groups), 7), 51 + min(len(span) // 4, 9)]


N_FEATURES = 61


def _candidates(text: str) -> tuple[int, list[tuple[int, int]], np.ndarray, list[tuple[int, int]]]:
    """Tokens of one area and its candidate spans: ``(tokens, token ranges, features, character ranges)``."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    ranges, chars, rows = [], [], []
    for i in range(len(tokens)):
        if text[tokens[i][0]] not in "+(" and not text[tokens[i][0]].isalnum():
            continue
        for j in range(i, min(i + LONGEST, len(tokens))):
            a, b = tokens[i][0], tokens[j][1]
            if text[b - 1].isalnum() and b - a >= 7 and (_HINT.search(text, a, b) or _AT.search(text, a, b)):
                row = np.zeros(N_FEATURES)
                row[_features(text[a:b], text[:a], text[b:])] = 1
                ranges.append((i, j + 1))
                chars.append((a, b))
                rows.append(row)
    return len(tokens), ranges, np.array(rows).reshape(-1, N_FEATURES), chars


def _spans_by_end(ranges: list[tuple[int, int]], tokens: int) -> list[list[int]]:
    ending: list[list[int]] = [[] for _ in range(tokens + 1)]
    for k, (_, end) in enumerate(ranges):
        ending[end].append(k)
    return ending


def _expected(tokens: int, ranges: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Probability of each span and kind, by the forward-backward algorithm over segments."""
    ending = _spans_by_end(ranges, tokens)
    total = np.logaddexp.reduce(scores, 1)
    forward, backward = np.full(tokens + 1, -np.inf), np.full(tokens + 1, -np.inf)
    forward[0] = backward[-1] = 0.0
    for end in range(1, tokens + 1):
        forward[end] = np.logaddexp.reduce([forward[end - 1], *(forward[ranges[k][0]] + total[k] for k in ending[end])])
    for end in range(tokens, 0, -1):  # every segment out of a token has been added before the token is left
        backward[end - 1] = np.logaddexp(backward[end - 1], backward[end])
        for k in ending[end]:
            backward[ranges[k][0]] = np.logaddexp(backward[ranges[k][0]], backward[end] + total[k])
    starts, ends = np.array(ranges).T
    return np.exp((forward[starts] + backward[ends] - forward[-1])[:, None] + scores)


def train(areas: list[tuple[str, list[tuple[str, int, int]]]], epochs: int = 12, rate: float = 0.5) -> np.ndarray:
    """Weights ``[feature, kind]`` that make the given spans of each area likely."""
    weights, squares = np.zeros((N_FEATURES, len(KINDS))), np.full((N_FEATURES, len(KINDS)), 1e-3)
    weights[0] = -3.0
    cases = []
    for text, spans in areas:
        tokens, ranges, rows, chars = _candidates(text)
        if ranges:
            truth = np.zeros((len(ranges), len(KINDS)))
            for kind, a, b in spans:
                if (a, b) in chars:
                    truth[chars.index((a, b)), KINDS.index(kind)] = 1
            cases.append((tokens, ranges, rows, truth))
    for _ in range(epochs):
        for tokens, ranges, rows, truth in cases:
            change = rows.T @ (truth - _expected(tokens, ranges, rows @ weights)) - 1e-4 * weights
            squares += change**2
            weights += rate * change / np.sqrt(squares)
    return weights


def best_spans(text: str, weights: np.ndarray) -> list[tuple[str, int, int]]:
    """The most likely segmentation of one area into spans and other text."""
    tokens, ranges, rows, chars = _candidates(text)
    if not ranges:
        return []
    scores = rows @ weights
    kinds, top, ending = scores.argmax(1), scores.max(1), _spans_by_end(ranges, tokens)
    best, back = [0.0] * (tokens + 1), [-1] * (tokens + 1)
    for end in range(1, tokens + 1):
        best[end] = best[end - 1]
        for k in ending[end]:
            if best[ranges[k][0]] + top[k] > best[end]:
                best[end], back[end] = best[ranges[k][0]] + top[k], k
    found, at = [], tokens
    while at:
        if back[at] < 0:
            at -= 1
        else:
            found.append((KINDS[kinds[back[at]]], *chars[back[at]]))
            at = ranges[back[at]][0]
    return found[::-1]


def _areas(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of words with digits or @, or around an "at" before a dotted name, which alone can hold a span."""
    found: list[list[int]] = []
    before, spelled = 0, {m.start(1): m.end() for m in _SPELLED.finditer(text)}
    reach = 0
    for m in _WORD.finditer(text):
        a, b = m.span()
        if a in spelled:
            a, reach = before, spelled[a]
        before = m.start()
        if a < reach or _HINT.search(text, a, b):
            if found and a - found[-1][1] <= 2:
                found[-1][1] = b
            else:
                found.append([a, b])
    yield from map(tuple, found)


def field_spans(area: str, weights: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """The most likely spans of an area of any length, in windows that overlap by the longest span."""
    tokens = [m.start() for m in _TOKEN.finditer(area)]
    at = first = 0
    while first + WINDOW < len(tokens):
        # A span that starts before the limit ends within the window.
        limit = tokens[first + WINDOW - LONGEST]
        word = max(area.rfind(blank, at, limit) for blank in " \n\t") + 1
        after = limit = word if word > tokens[first] else limit
        for kind, a, b in best_spans(area[at : tokens[first + WINDOW]], weights):
            if at + a < limit:
                yield kind, at + a, at + b
                after = max(after, at + b)
        at, first = after, bisect_left(tokens, after)
    yield from ((kind, at + a, at + b) for kind, a, b in best_spans(area[at:], weights))


def disguised(text: str, spans: list[tuple[str, int, int]], turn: int) -> tuple[str, list[tuple[str, int, int]]]:
    """The area as it is, or with its first span written differently: a phone number without its country
    code, an address with " at "."""
    for k, (kind, a, b) in enumerate(spans):
        part = text[a:b]
        new = re.sub(r"^\+[0-9]{1,3}[ .-]?(?=[0-9(])", "", part) if kind == "phone" else part.replace("@", " at ") if kind == "email" else part
        if turn % 2 and new != part and len(spans) == 1:
            return text[:a] + new + text[b:], [(kind, a, a + len(new))]
    return text, spans


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in slices(batches):
        found = []
        for text in rows.column(0).to_pylist():
            if text and _HINT.search(text):
                spans = base_spans(text)
                found += [text[a : min(b, a + 400)] for a, b in _areas(text)][:20] if spans else []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(found)], ["area"])


def _find(batches: Iterator[pa.RecordBatch], weights) -> Iterator[pa.RecordBatch]:
    weights, order = weights.value, {kind: k for k, kind in enumerate(KINDS)}
    for rows, _, _ in slices(batches):
        out = []
        for text in rows.column(1).to_pylist():
            base = base_spans(text) if text and _HINT.search(text) else []
            spans = list(base)
            if text and (_HINT.search(text) or _SPELLED.search(text)):
                taken = sorted((a, b) for _, a, b in base)
                for start, end in _areas(text):
                    for kind, a, b in field_spans(text[start:end], weights):
                        if not any(x < start + b and start + a < y for x, y in taken):
                            spans.append((kind, start + a, start + b))
                spans.sort(key=lambda s: (order[s[0]], *s[1:]))
            named = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
            out.append([*(sum(k == kind for k, _, _ in base) for kind in KINDS), hashlib.sha256(named.encode()).hexdigest(), ",".join(f"{k}:{a}:{b}" for k, a, b in spans)])
        yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(c) for c in zip(*out))], ["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_areas: int = 600) -> DataFrame:
    """``(<id_col>, n_email, n_ip, n_card, n_phone, base_sha256, spans)`` for each row.

    The counts and the hash are of the spans that the patterns find; ``spans`` lists these and the field's
    as ``kind:start:end`` in characters, by kind and start. A span of the field never overlaps one of the
    patterns. The field learns from ``training_areas`` stretches of text at most, chosen by hash. Null and
    empty texts hold nothing. Rows that repeat an id are handled one by one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    areas = texts.select("text").mapInArrow(_examples, "area string").distinct().orderBy(F.xxhash64("area"), "area").limit(training_areas)
    examples = [disguised(r.area, base_spans(r.area), k) for k, r in enumerate(areas.collect())]
    weights = docs.sparkSession.sparkContext.broadcast(train(examples))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    found = texts.mapInArrow(partial(_find, weights=weights), f"id long, {counts}, base_sha256 string, spans string")
    return found.withColumnRenamed("id", id_col)

