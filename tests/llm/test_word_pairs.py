"""The word-pair model against a plain statement of its formulas, and what it tells apart."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from corpus_pipeline import quality_rules
from feedlake.llm.quality_rules import judge_quality
from feedlake.llm.word_pairs import discounts, word_surprise

SLOTS = 2**21


def chained(rng: random.Random, words: int) -> list[str]:
    """Made-up prose in which only five words can follow each word."""
    out, at = [], rng.randrange(300)
    for _ in range(words):
        out.append("w" + "".join(chr(97 + int(c)) for c in str(at)) + "e")
        at = (at * 7 + rng.randrange(5) * 11 + 1) % 300
    return out


def surprises(texts: dict[int, str]) -> dict[int, float]:
    pairs = {}
    for key, text in texts.items():
        words = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        pairs[key] = Counter(zip([None, *words], words))
    counts = sum(pairs.values(), Counter())
    follows, often = Counter(b for _, b in counts), Counter()
    for (a, _), n in counts.items():
        often[a] += n
    off, single = (discounts([sum(n == k for n in c.values()) for k in (1, 2, 3, 4)]) for c in (counts, follows))
    left = Counter()
    for (a, _), n in counts.items():
        left[a] += off[min(n, 3)]
    unseen, out = sum(single[min(n, 3)] for n in follows.values()) / SLOTS, {}
    for key, own in pairs.items():
        total = 0.0
        for (a, b), n in own.items():
            others = counts[a, b] - n
            known = follows[b] - (others == 0)
            alone = (known - single[min(known, 3)] + unseen) / len(counts)
            total -= n * math.log((others - off[min(others, 3)] + left[a] * alone) / often[a])
        out[key] = total / max(sum(own.values()), 1)
    return out


def test_surprise_follows_the_formulas(spark):
    rng = random.Random(1)
    texts = {k: " ".join(chained(rng, rng.randrange(1, 90))) for k in range(120)}
    texts |= {200: None, 201: "", 202: " .\n", 203: "Жук и жук, 漢字 é É", 204: texts[3], 205: "Wae, WAE! wae"}
    rows = spark.createDataFrame(list(texts.items()), "key long, text string")
    got = word_surprise(rows, "key").collect()
    assert {r.key: r.surprise for r in got} == pytest.approx(surprises(texts), rel=1e-5)
    assert len(got) == len(texts)


def test_shuffled_words_are_rejected(spark):
    rng = random.Random(2)
    texts = [chained(rng, 120) for _ in range(300)]
    shuffled = [rng.sample(words, len(words)) for words in texts[:15]]
    docs = spark.createDataFrame([(k, " ".join(words), "en") for k, words in enumerate(texts + shuffled)], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in judge_quality(docs).collect()}
    assert sum(kept[k] for k in range(300)) >= 297
    assert not any(kept[k] for k in range(300, 315))


def test_corpus_stage_drops_shuffled_words(spark):
    rng = random.Random(3)
    texts = [chained(rng, 120) for _ in range(300)]
    texts.append(rng.sample(texts[0], 120))
    docs = spark.createDataFrame([(k, " ".join(words), "en") for k, words in enumerate(texts)], "doc_id long, text string, lang string")
    left = {r.doc_id for r in quality_rules(spark, docs, "").collect()}
    assert len(left) >= 297 and 300 not in left
