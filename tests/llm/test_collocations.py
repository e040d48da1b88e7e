"""Collocations against a plain count of all phrases."""

import re
from collections import Counter, defaultdict

from feedlake.jobs import read_table
from feedlake.llm.collocations import collocations
from tests.conftest import data_dir


def expected(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, found in counts.items():
        many = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        held = {q[i:j] for q, a in many.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and 100 * a >= 80 * found[q[i:j]]}
        scored = []
        for p, a in many.items():
            if p not in held:
                score, _, left, right = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_phrases_of_documents_equal_a_plain_count(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    found = sorted(map(tuple, collocations(docs.repartition(5), least=12, top=500).collect()))
    assert found == expected(rows, 12, 500)
    assert len(found) > 500


def test_odd_rows(spark):
    rows = [
        ("en", "New  York\tis big. new york, NEW YORK; york new\x0cyork new"),
        ("en", "new york is big"),
        ("en", None),
        ("en", ""),
        ("en", " .,; "),
        (None, "a b c d e a b c d é é é é"),
        (None, "a b c d"),
        ("", "x y x y x y"),
        ("de", "w" * 70_000 + " z " + "w" * 70_000 + " z"),
    ]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, size int, n int")
    assert sorted(map(tuple, collocations(docs, least=2, top=50).collect())) == expected(rows, 2, 50)
    assert collocations(docs.limit(0)).collect() == []
    assert collocations(docs.where("text is null")).collect() == []
