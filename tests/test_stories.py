"""Stories against a comparison of all pairs of articles, and made-up reprints."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from feedlake.jobs import news
from feedlake.operators.stories import story_clusters
from tests.conftest import data_dir

SCHEMA = "article_id bigint, source string, published timestamp_ntz, title string, summary string"


def test_stories_of_the_wire_equal_a_comparison_of_all_pairs(spark):
    rows = {r.article_id: r for r in spark.read.parquet(f"{data_dir('sf0.01')}/wire_articles.parquet").collect()}
    holding, size = defaultdict(list), {}
    for i, r in rows.items():
        words = re.findall(r"[^\W_]+", (r.summary if (r.summary or "").strip() else r.title or "").lower())
        pairs = set(zip(words, words[1:])) or set(words)
        size[i] = len(pairs)
        for pair in pairs:
            holding[pair].append(i)
    shared = Counter(pair for ids in holding.values() for pair in combinations(ids, 2))
    same = {(a, b) for (a, b), n in shared.items() if n >= max(0.2 * min(size[a], size[b]), min(3, size[a], size[b])) and abs(rows[a].published - rows[b].published) <= dt.timedelta(7)}
    story = {r.article_id: r.story_id for r in news.stories(spark, data_dir("sf0.01")).collect()}
    sources = {(a, b) for a, b in same if (rows[a].source or "").strip().lower() != (rows[b].source or "").strip().lower() and rows[a].source and rows[b].source}
    found = sum(a in story and story[a] == story.get(b) for a, b in sources)
    assert len(sources) > 300 and found >= 0.97 * len(sources)
    # Hardly any two articles of a story have nothing in common.
    members = defaultdict(list)
    for i, s in story.items():
        members[s].append(i)
    together = [pair for ids in members.values() for pair in combinations(sorted(ids), 2)]
    assert sum(shared[a, b] + shared[b, a] == 0 for a, b in together) < 0.1 * len(together)


def test_reprints_cuts_and_retellings(spark):
    rng = random.Random(8)
    vocabulary = [f"word{k}" for k in range(3000)]
    day = dt.datetime(2024, 3, 1)
    story = rng.choices(vocabulary, k=60)
    retold = [w if rng.random() < 0.75 else rng.choice(vocabulary) for w in story]
    told = [" ".join(story), " ".join(story).upper().replace(" ", "\n", 9), " ".join(story[20:26]), " ".join(retold), "our own line first: " + " ".join(story[:40])]
    rows = [(k, f"site{k}", day + dt.timedelta(days=k), "title", text) for k, text in enumerate(told)]
    rows += [(100 + k, f"site{k}", day, None, " ".join(rng.choices(vocabulary, k=60))) for k in range(200)]
    # One site's own copies, the story again a year later, articles without words.
    rows += [(400 + k, name, day, None, "a site prints this twice in a row") for k, name in enumerate(["Own", " own "])]
    rows += [(500, "late", day + dt.timedelta(days=365), None, " ".join(story)), (501, "x", day, None, None), (502, "y", day, "", " "), (503, None, day, "Short", None), (504, "z", day, "short!", "")]
    found = story_clusters(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(k, 0, 5, 5) for k in range(5)]
    assert story_clusters(spark.createDataFrame([], SCHEMA)).collect() == []


# Made-up articles: 1, 2 and 3 retell one story in different outlets, 4 and 5 are another story from
# the same outlet (not a cross-source cluster), 6 is unrelated, 7 shares no words.
BASE = "acme shares rally after the quarterly report beats forecasts as analysts raise their outlook for the year"
ARTICLES = [
    (1, "Acme rallies", BASE, "Wire A"),
    (2, "Acme rallies on results", BASE + " and demand", "Wire B"),
    (3, "Acme rallies", "acme shares rally after the quarterly report beats forecasts as analysts raise their outlook", "Wire C"),
    (4, "Zenith files report", "zenith files its annual report with the regulator and names a new board chair today", "Wire A"),
    (5, "Zenith files report", "zenith files its annual report with the regulator and names a new board chair today", "Wire A"),
    (6, "Orbit slumps", "orbit shares slump as supply costs climb and margins shrink across the whole segment", "Wire B"),
    (7, "Short", "tiny", "Wire C"),
]


def test_story_clusters(spark):
    df = spark.createDataFrame([(i, source, dt.datetime(2024, 3, 1), title, text) for i, title, text, source in ARTICLES], SCHEMA)
    got = {r.article_id: (r.story_id, r.articles, r.sources) for r in story_clusters(df).collect()}
    assert got == {1: (1, 3, 3), 2: (1, 3, 3), 3: (1, 3, 3)}
