"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from feedlake.jobs import read_table
from feedlake.llm.spelling_variants import group_variants, spelling_variants
from tests.conftest import data_dir


def expected(words):
    """Near words share a text with one letter left out, or one is such a text of the other."""
    near = {w: set() for w in words}
    gaps = {}
    for w in words:
        for i in range(len(w)):
            short = w[:i] + w[i + 1 :]
            if short in words:
                near[w].add(short)
                near[short].add(w)
            gaps.setdefault((i, short), []).append(w)
    for group in gaps.values():
        for a in group:
            near[a].update(b for b in group if b != a)
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}
    out = []
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None))
    return sorted(out)


def found(df):
    return sorted(map(tuple, df.select("word", "form", "root", "n", "n_near", "form_n").collect()))


def test_words_of_documents_equal_a_comparison_of_all(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    counts = Counter(w for r in docs.select("text").where("text is not null").collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r.text.encode().lower().decode()))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert found(spelling_variants(docs)) == expected(words)


def test_random_words_of_few_letters(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(3, 9))): rng.randint(1, 60) for _ in range(1500)}
    assert found(group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))) == expected(words)


def test_long_words(spark):
    rng = random.Random(6)
    words = {}
    for size in (39, 40, 41, 42, 300):
        word = "".join(rng.choices("ab", k=size))
        for at in (0, size // 2, size - 1):
            words[word] = 50
            words[word[:at] + word[at + 1 :]] = 9
            words[word[:at] + "c" + word[at:]] = 20
            words[word[:at] + "d" + word[at + 1 :]] = 3
    words["a" * 60] = words["a" * 61] = 7
    assert found(group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))) == expected(words)


def test_odd_texts(spark):
    giant = "ab" * 40_000
    texts = [None, "", "12 34 ...", "Grüße GRüßE grüße_grüsse", "ÀÉîõü àéîõü", *[giant, giant[:-1] + "c"] * 3, *["colour color Colour COLOUR"] * 3]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    rows = {r[0]: r[1:] for r in found(spelling_variants(docs))}
    assert rows["color"] == ("colour", "colour", 3, 1, 9)
    assert rows[giant][3] == 1 and rows["grüße"] == (None, "grüße", 3, 0, None)
    assert found(spelling_variants(docs.limit(0))) == []
