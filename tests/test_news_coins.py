"""News and coin analytics against plain-Python statements over the tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from feedlake.operators import coins, news
from feedlake.sources.specs import load_specs
from tests import brute
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=("sf0.01", "odd"))
def t(request, spark):
    folder = data_dir(request.param)
    spec_rows = brute.spec_dicts(spark, folder)
    rows = brute.load_rows(spark, folder, "responses")
    raw = spark.read.parquet(f"{folder}/responses.parquet")
    specs = load_specs(spark.read.parquet(f"{folder}/feed_specs.parquet"))
    return {
        "raw": raw,
        "specs": specs,
        "rows": rows,
        "spec_rows": spec_rows,
        "articles": brute.articles(rows, spec_rows),
        "arts_df": news.articles(raw, specs),
    }


def entries(a):
    for e in a["tickers"]:
        if isinstance(e, dict):
            yield brute.text_of(e.get("ticker")), brute.num(e.get("score")), brute.num(e.get("relevance")), brute.text_of(e.get("label"))
        else:
            yield None, None, None, None


def test_ticker_sentiment_daily(t):
    acc = defaultdict(lambda: [set(), [], 0.0, 0.0, 0])
    for i, a in t["articles"].items():
        if a["published"] is None:
            continue
        for ticker, score, rel, _ in entries(a):
            s = acc[(ticker, a["published"].date())]
            s[0].add(i)
            if score is not None:
                s[1].append(score)
            if score is not None and rel is not None and rel > 0:
                s[2] += score * rel
                s[3] += rel
                s[4] += 1
    got = {(r.ticker, r.day): r for r in news.ticker_sentiment_daily(t["arts_df"]).collect()}
    assert set(got) == set(acc)
    for k, (ids, scores, num, den, n) in acc.items():
        g = got[k]
        assert g.articles == len(ids)
        assert g.avg_score == (pytest.approx(sum(scores) / len(scores)) if scores else None)
        assert g.weighted_score == (pytest.approx(num / den) if n else None)


def test_ticker_comentions_and_label_check(t):
    pairs = defaultdict(int)
    bad = []
    for i, a in t["articles"].items():
        names = sorted({e[0] for e in entries(a) if e[0] is not None})
        for x in range(len(names)):
            for y in range(x + 1, len(names)):
                pairs[(names[x], names[y])] += 1
    got = {(r.ticker_a, r.ticker_b): r.articles for r in news.ticker_comentions(t["arts_df"]).collect()}
    assert got == dict(pairs)

    def rule(s):
        return "bearish" if s <= -0.3 else "slightly_bearish" if s <= -0.1 else "neutral" if s < 0.1 else "slightly_bullish" if s < 0.3 else "bullish"

    for i, a in t["articles"].items():
        if a["overall_score"] is not None and a["overall_label"] != rule(a["overall_score"]):
            bad.append((i, None, a["overall_label"], rule(a["overall_score"])))
        for ticker, score, _, label in entries(a):
            if score is not None and label != rule(score):
                bad.append((i, ticker, label, rule(score)))
    got = sorted((r.id, r.ticker or "", r.label or "", r.expected_label) for r in news.label_score_check(t["arts_df"]).collect())
    assert got == sorted((i, k or "", lab or "", e) for i, k, lab, e in bad)


def test_poll_new_articles(t):
    spec = t["spec_rows"]["news_sentiment"]
    polls = defaultdict(set)
    for r in t["rows"]:
        if r["feed"] == "news_sentiment" and brute.verdict(r["status"], r["body"], spec) == "ok":
            ids = {rec["id"] for rec in brute.records(r["body"], spec) if isinstance(rec, dict) and brute.is_int(rec.get("id"))}
            polls[(r["request_key"], r["fetched_at"])] |= ids
    exp = {}
    for (k, at), ids in polls.items():
        earlier = set().union(*[v for (k2, at2), v in polls.items() if k2 == k and at2 < at])
        exp[(k, at)] = (len(ids), len(ids - earlier))
    got = {(r.request_key, r.fetched_at): (r.articles, r.new_articles) for r in news.poll_new_articles(t["raw"], t["specs"]).collect()}
    assert got == exp


def test_news_freshness(t):
    delays = defaultdict(list)
    for a in t["articles"].values():
        if a["published"] is not None:
            delays[a["source"]].append(int((a["first_seen"] - a["published"]).total_seconds() // 1))
    got = {r.source: (r.articles, r.median_delay_s, r.max_delay_s) for r in news.news_freshness(t["arts_df"]).collect()}
    exp = {s: (len(d), sorted(d)[math.ceil(len(d) / 2) - 1], max(d)) for s, d in delays.items()}
    assert got == exp


def day_snapshot_records(t, feed):
    spec = t["spec_rows"][feed]
    ok = [r for r in brute.ok_rows(t["rows"], t["spec_rows"]) if r["feed"] == feed]
    snaps = brute.newest_per(ok, lambda r: (r["request_key"], r["run_date"]))
    for (key, day), r in snaps.items():
        for pos, rec in enumerate(brute.records(r["body"], spec)):
            if isinstance(rec, dict) and isinstance(rec.get("id"), str):
                yield key, day, r, pos, rec


def dec(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        return Decimal(str(v).strip())
    except Exception:
        return None


def test_coin_daily_prices_and_moves(t):
    acc = defaultdict(list)
    ranks = {}
    for key, day, _, _, rec in day_snapshot_records(t, "coin_ranking"):
        acc[(rec["id"], day)].append(dec(rec.get("price")))
        rank = rec.get("rank")
        if brute.is_int(rank):
            k = (key, rec["id"], day)
            ranks[k] = min(ranks.get(k, rank), rank)
    got = {(r.id, r.run_date): r for r in coins.coin_daily_prices(coins.ranking_day_records(t["raw"], t["specs"])).collect()}
    assert set(got) == set(acc)
    for k, prices in acc.items():
        p = [x for x in prices if x is not None]
        g = got[k]
        assert (g.listings, g.priced) == (len(prices), len(p))
        assert g.min_price == (min(p) if p else None) and g.max_price == (max(p) if p else None)
        assert g.avg_price == (pytest.approx(float(sum(p) / len(p))) if p else None)
    moves = {}
    for (key, cid, day), rank in ranks.items():
        earlier = [d for (k2, c2, d) in ranks if k2 == key and c2 == cid and d < day]
        if earlier:
            prev = max(earlier)
            moves[(key, cid, day)] = (rank, prev, ranks[(key, cid, prev)], ranks[(key, cid, prev)] - rank)
    got_moves = {(r.request_key, r.id, r.run_date): (r.rank, r.prev_run_date, r.prev_rank, r.move) for r in coins.coin_rank_moves(coins.ranking_day_records(t["raw"], t["specs"])).collect()}
    assert got_moves == moves


def test_catalog_and_changes(t):
    spec = t["spec_rows"]["coin_list"]
    ok = [r for r in brute.ok_rows(t["rows"], t["spec_rows"]) if r["feed"] == "coin_list"]
    current = brute.newest_per(ok, lambda r: r["request_key"])
    best, keys = {}, defaultdict(set)
    for key, r in current.items():
        for pos, rec in enumerate(brute.records(r["body"], spec)):
            if isinstance(rec, dict) and isinstance(rec.get("id"), str):
                keys[rec["id"]].add(key)
                order = (r["fetched_at"], r["body"], -pos)
                if rec["id"] not in best or order > best[rec["id"]][0]:
                    sym = brute.text_of(rec.get("symbol"))
                    best[rec["id"]] = (order, sym.strip().lower() if sym is not None else None, brute.text_of(rec.get("name")))
    got = {r.id: (r.symbol, r.name, r.requests) for r in coins.coin_catalog_current(t["raw"], t["specs"]).collect()}
    assert got == {i: (b[1], b[2], len(keys[i])) for i, b in best.items()}

    daily = brute.newest_per(ok, lambda r: (r["request_key"], r["run_date"]))
    sets = {k: {rec["id"] for rec in brute.records(r["body"], spec) if isinstance(rec, dict) and isinstance(rec.get("id"), str)} for k, r in daily.items()}
    exp = set()
    for (key, day), ids in sets.items():
        earlier = [d for (k2, d) in sets if k2 == key and d < day]
        if earlier:
            prev = max(earlier)
            exp |= {(key, day, prev, i, "added") for i in ids - sets[(key, prev)]}
            exp |= {(key, day, prev, i, "removed") for i in sets[(key, prev)] - ids}
    got_changes = {tuple(r) for r in coins.coin_listing_changes(t["raw"], t["specs"]).collect()}
    assert got_changes == exp


def int_text(v):
    if brute.is_int(v):
        return Decimal(v)
    if isinstance(v, float) and v.is_integer():
        return Decimal(int(v))
    if isinstance(v, str):
        d = dec(v)
        if d is not None and d == d.to_integral_value():
            return Decimal(int(d))
    return None


def test_top_coins(t):
    caps = {}
    for _, day, _, _, rec in day_snapshot_records(t, "coin_ranking"):
        cap = int_text(rec.get("market_cap"))
        if cap is not None:
            k = (day, rec["id"])
            caps[k] = max(caps.get(k, cap), cap)
    per_day = defaultdict(list)
    for (day, cid), cap in caps.items():
        per_day[day].append((-cap, cid.encode("utf-8"), cid, cap))
    exp = {(d, i + 1, cid, cap) for d, xs in per_day.items() for i, (_, _, cid, cap) in enumerate(sorted(xs)[:10])}
    got = {tuple(r) for r in coins.top_coins_daily(coins.ranking_day_records(t["raw"], t["specs"])).collect()}
    assert got == exp


def current_records(t, feed):
    spec = t["spec_rows"][feed]
    ok = [r for r in brute.ok_rows(t["rows"], t["spec_rows"]) if r["feed"] == feed]
    for key, r in brute.newest_per(ok, lambda r: r["request_key"]).items():
        for pos, rec in enumerate(brute.records(r["body"], spec)):
            if isinstance(rec, dict) and isinstance(rec.get("id"), str):
                yield key, r, pos, rec


def test_platforms_and_coverage(t):
    exp = set()
    for _, _, _, rec in current_records(t, "coin_list"):
        if isinstance(rec.get("platforms"), dict):
            exp |= {(rec["id"], k, brute.text_of(v)) for k, v in rec["platforms"].items()}
    assert {tuple(r) for r in coins.coin_platform_addresses(t["raw"], t["specs"]).collect()} == exp

    catalog = coins.coin_catalog_current(t["raw"], t["specs"])
    per_symbol = Counter(r.symbol for r in catalog.collect() if r.symbol is not None)
    best = {}
    for _, r, pos, rec in current_records(t, "coin_ranking"):
        order = (r["fetched_at"], r["body"], -pos)
        if rec["id"] not in best or order > best[rec["id"]][0]:
            sym = brute.text_of(rec.get("symbol"))
            best[rec["id"]] = (order, sym.strip().lower() if sym is not None else None)
    exp_cov = {i: (s, per_symbol.get(s, 0) if s is not None else 0) for i, (_, s) in best.items()}
    got = {r.id: (r.symbol, r.catalog_ids) for r in coins.catalog_ranking_coverage(t["raw"], t["specs"], catalog).collect()}
    assert got == exp_cov


def test_unify_sources(t):
    exp = set()
    for feed in ("news_sentiment", "coin_ranking"):
        spec = t["spec_rows"][feed]
        ok = [r for r in brute.ok_rows(t["rows"], t["spec_rows"]) if r["feed"] == feed]
        for r in brute.newest_per(ok, lambda r: (r["request_key"], r["run_date"])).values():
            for rec in brute.records(r["body"], spec):
                if not isinstance(rec, dict):
                    continue
                if feed == "news_sentiment":
                    when = brute.parse_published(rec.get("published"))
                    for e in rec.get("tickers") or [] if isinstance(rec.get("tickers"), list) else []:
                        if isinstance(e, dict):
                            exp.add((feed, brute.text_of(e.get("ticker")), when, brute.num(e.get("score"))))
                else:
                    sym = brute.text_of(rec.get("symbol"))
                    exp.add((feed, sym.strip().upper() if sym is not None else None, r["fetched_at"], brute.num(rec.get("price"))))
    exp = {(f, e, w, round(v, 9)) for f, e, w, v in exp if e is not None and w is not None and v is not None}
    got = {(r.feed, r.entity, r.observed_at, round(r.value, 9)) for r in coins.unify_sources(t["raw"], t["specs"]).collect()}
    assert got == exp


def test_topic_counts(t):
    acc = defaultdict(lambda: [set(), []])
    arts = news.articles(t["raw"], t["specs"], ("published", "topics")).collect()
    for a in arts:
        if a.published is None:
            continue
        for e in a.topics or []:
            s = acc[(e.topic, a.published.date())]
            s[0].add(a.id)
            if e.relevance is not None:
                s[1].append(e.relevance)
    got = {(r.topic, r.day): (r.articles, r.avg_relevance) for r in news.topic_counts_daily(news.articles(t["raw"], t["specs"], ("published", "topics"))).collect()}
    assert got == {k: (len(ids), pytest.approx(sum(rs) / len(rs)) if rs else None) for k, (ids, rs) in acc.items()}
