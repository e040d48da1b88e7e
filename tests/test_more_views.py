"""Remaining views against plain-Python statements: history, retention, trends, top-k, groups."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedlake.operators import coins, news, payloads
from feedlake.sources.specs import load_specs
from tests import brute
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=("sf0.01", "odd"))
def t(request, spark):
    folder = data_dir(request.param)
    spec_rows = brute.spec_dicts(spark, folder)
    rows = brute.load_rows(spark, folder, "responses")
    for r in rows:
        r["verdict"] = brute.verdict(r["status"], r["body"], spec_rows.get(r["feed"]))
    raw = spark.read.parquet(f"{folder}/responses.parquet")
    specs = load_specs(spark.read.parquet(f"{folder}/feed_specs.parquet"))
    return {"raw": raw, "specs": specs, "rows": rows, "spec_rows": spec_rows, "articles": brute.articles(rows, spec_rows), "arts": news.articles(raw, specs)}


def test_quarantine_splits_input(t, spark, scratch):
    clean, bad = payloads.split_by_verdict(t["raw"], t["specs"], f"{scratch}/split")
    cols = ("feed", "request_key", "run_date", "fetched_at", "status", "attempts", "error", "body")
    got_bad = Counter(tuple(r[c] for c in cols) + (r.verdict,) for r in bad.collect())
    exp_bad = Counter(tuple(r[c] for c in cols) + (r["verdict"],) for r in t["rows"] if r["verdict"] != "ok")
    assert got_bad == exp_bad
    got_clean = Counter(tuple(r) for r in clean.select(*cols).collect())
    assert got_clean == Counter(tuple(r[c] for c in cols) for r in t["rows"] if r["verdict"] == "ok")


def test_ticker_trend_and_top(t):
    daily = news.ticker_sentiment_daily(t["arts"]).cache()
    rows = [r for r in daily.collect()]
    by_ticker = defaultdict(list)
    for r in rows:
        if r.avg_score is not None:
            by_ticker[r.ticker].append((r.day, r.avg_score))
    got = {(r.ticker, r.day): r for r in news.ticker_sentiment_trend(daily).collect()}
    for ticker, series in by_ticker.items():
        series.sort()
        for i, (day, score) in enumerate(series):
            g = got[(ticker, day)]
            prev = series[i - 1] if i else None
            assert g.prev_day == (prev[0] if prev else None)
            assert g.change == (pytest.approx(score - prev[1]) if prev else None)
            window = [s for d, s in series if day - dt.timedelta(days=6) <= d <= day]
            assert g.ma7 == pytest.approx(sum(window) / len(window))
    per_day = defaultdict(list)
    for r in rows:
        per_day[r.day].append((-r.articles, r.ticker))
    def order(x):
        return (x[0], x[1] is not None, (x[1] or "").encode("utf-8"))

    exp = {(d, i + 1, tk, -a) for d, xs in per_day.items() for i, (a, tk) in enumerate(sorted(xs, key=order)[:10])}
    assert {tuple(r) for r in news.top_tickers_daily(daily).collect()} == exp


def test_topics_sources_and_distinct_estimate(t):
    topics = defaultdict(lambda: [set(), []])
    sources = defaultdict(lambda: [set(), [], 0])
    tickers = defaultdict(lambda: [set(), set()])
    for i, a in t["articles"].items():
        if a["published"] is None:
            continue
        day = a["published"].date()
        s = sources[(a["source"], day)]
        s[0].add(i)
        if a["overall_score"] is not None:
            s[1].append(a["overall_score"])
        s[2] += a["overall_label"] in ("bullish", "slightly_bullish")
        if a["tickers"]:
            tickers[day][1].add(i)
            for e in a["tickers"]:
                name = brute.text_of(e.get("ticker")) if isinstance(e, dict) else None
                if name is not None:
                    tickers[day][0].add(name)
    got = {(r.source, r.day): (r.articles, r.avg_score, r.bullish_share) for r in news.news_source_daily(t["arts"]).collect()}
    assert set(got) == set(sources)
    for k, (ids, scores, bull) in sources.items():
        assert got[k][0] == len(ids)
        assert got[k][1] == (pytest.approx(sum(scores) / len(scores)) if scores else None)
        assert got[k][2] == pytest.approx(bull / len(ids))
    est = {r.day: (r.tickers, r.articles) for r in news.approx_distinct_tickers_daily(t["arts"]).collect()}
    assert set(est) == set(tickers)
    for day, (names, ids) in tickers.items():
        assert est[day][1] == len(ids)
        assert abs(est[day][0] - len(names)) <= 0.05 * len(names)


def test_ticker_estimate_keeps_one_sketch_a_day(t, capsys):
    news.approx_distinct_tickers_daily(t["arts"]).explain()
    keys = re.findall(r"keys=\[([^\]]*)\], functions=\[[^\]]*approx_count_distinct", capsys.readouterr().out)
    assert keys and all(re.fullmatch(r"day#\d+", k) for k in keys)


def test_catalog_groups_and_collisions(t):
    catalog = coins.coin_catalog_current(t["raw"], t["specs"]).cache()
    rows = catalog.collect()
    parent = {r.id: r.id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for r in rows:
        if r.symbol is not None:
            by_key[("s", r.symbol)].append(r.id)
        name = r.name.strip().lower() if r.name is not None else ""
        if name:
            by_key[("n", name)].append(r.id)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for i in parent:
        groups[find(i)].append(i)
    exp = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r.id: (r.group_id, r.size) for r in coins.coin_identity_groups(catalog).collect()}
    assert got == exp
    sym = defaultdict(list)
    for r in rows:
        if r.symbol is not None:
            sym[r.symbol].append(r.id)
    exp_c = {s: (len(v), sorted(v)) for s, v in sym.items() if len(v) >= 2}
    assert {r.symbol: (r.ids, r.id_list) for r in coins.symbol_collisions(catalog).collect()} == exp_c


def test_sentiment_model_quality(spark):
    from feedlake.operators import model

    folder = data_dir("sf0.1")
    raw = spark.read.parquet(f"{folder}/responses.parquet").repartition(4)
    specs = load_specs(spark.read.parquet(f"{folder}/feed_specs.parquet"))
    arts = news.articles(raw, specs, ("title", "summary", "published", "overall_label")).where(
        F.col("published").isNotNull() & F.col("title").isNotNull() & F.col("overall_label").isNotNull()
    ).cache()
    cutoff = dt.date(2024, 3, 1)
    fitted = model.train_label_model(arts, cutoff)
    later = arts.where(F.col("published") >= F.lit(cutoff))
    pred = model.predict_labels(fitted, later.select("id", "title", "summary")).join(later.select("id", "overall_label"), "id")
    n = pred.count()
    acc = pred.where(F.lower(F.trim("predicted_label")) == F.lower(F.trim("overall_label"))).count() / n
    top = later.groupBy("overall_label").count().orderBy(F.desc("count")).first()[1] / n
    assert acc >= 0.45 and acc >= top + 0.10, (acc, top)
