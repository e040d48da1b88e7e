"""Market views, trending words and planned requests against plain-Python statements over whole tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from feedlake.jobs import coins, news, raw
from feedlake.operators import market
from feedlake.plans.request_plan import plan_requests, store_plan
from feedlake.sources.fetch import Answer, fetch_feeds
from feedlake.sources.specs import VENDOR_FEEDS, FeedSpec
from tests import brute
from tests.conftest import data_dir

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=("sf0.01", "odd"))
def tables(request, spark):
    folder = data_dir(request.param)
    specs = brute.spec_dicts(spark, folder)
    rows = brute.load_rows(spark, folder, "responses")
    ranking = [r for r in brute.ok_rows(rows, specs) if r["feed"] == "coin_ranking"]
    pages = brute.newest_per(ranking, lambda r: (r["request_key"], r["run_date"]))
    return {"folder": folder, "specs": specs, "responses": rows, "pages": pages, "requests": brute.load_rows(spark, folder, "requests")}


def coin_records(tables, page):
    for rec in brute.records(page["body"], tables["specs"]["coin_ranking"]):
        if isinstance(rec, dict) and isinstance(rec.get("id"), str):
            yield rec


def decimal(value):
    return None if value is None or isinstance(value, bool) else Decimal(str(value))


def test_venue_rankings(spark, tables):
    asked = defaultdict(set)
    for r in tables["requests"]:
        if r["feed"] == "coin_ranking" and (r["params"] or {}).get("venue") is not None:
            asked[r["params"]["venue"], r["run_date"]].add(r["request_key"])
    expected = {}
    for (venue, day), keys in asked.items():
        pages = [tables["pages"].get((key, day)) for key in keys]
        for page in sorted((p for p in pages if p), key=lambda p: (p["fetched_at"], p["body"]), reverse=True):
            for id_, rec in {r["id"]: r for r in reversed(list(coin_records(tables, page)))}.items():
                row = expected.setdefault((venue, day, id_), [rec.get("rank"), decimal(rec.get("price")), 0, all(pages)])
                row[2] += 1
    found = {(r.venue, r.run_date, r.id): [r["rank"], r.price, r.pages, r.complete] for r in coins.venue_rankings(spark, tables["folder"]).collect()}
    assert found == expected


def test_venue_rankings_with_missing_and_tied_pages(spark):
    day, at = dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 6)
    asked = [("coin_ranking", key, day, {"venue": venue}) for key, venue in (("p1", "North"), ("p2", "North"), ("p1", "North"), ("p3", "South"), ("p4", "South"))]
    asked += [("coin_ranking", "p5", day, None), ("coin_ranking", "p5", day, {"limit": "5"})]

    def page(key, items, status=200):
        return ("coin_ranking", key, day, at, status, 1, None, '{"result":{"items":[' + items + "]}}")

    # Made-up pages: two of one venue fetched at the same time, one that failed, one nobody asked for.
    pages = [
        page("p1", '{"id":"x","rank":"4","price":"0.10"},{"id":"x","rank":9},{"id":7}'), page("p2", '{"id":"x","rank":"2.5","price":"b"},{"id":"y"}'),
        page("p3", '{"id":"x","rank":1}'), page("p4", '{"id":"z"}', 503), page("p5", '{"id":"q"}'),
    ]
    requests = spark.createDataFrame(asked, "feed string, request_key string, run_date date, params map<string,string>")
    responses = spark.createDataFrame(pages, "feed string, request_key string, run_date date, fetched_at timestamp_ntz, status int, attempts int, error string, body string")
    specs = {"coin_ranking": FeedSpec("coin_ranking", "$.result.items", require_array=True)}
    found = {(r.venue, r.id): (r["rank"], r.price, r.pages, r.complete) for r in market.venue_rankings(requests, responses, specs).collect()}
    assert found == {("North", "x"): (4, Decimal("0.1"), 2, True), ("North", "y"): (None, None, 1, True), ("South", "x"): (1, None, 1, False)}


def priced_days(tables):
    prices, caps = defaultdict(list), defaultdict(list)
    for (_, day), page in tables["pages"].items():
        for rec in coin_records(tables, page):
            if rec.get("price") is not None:
                prices[day, rec["id"]].append(decimal(rec["price"]))
            if rec.get("market_cap") is not None:
                caps[day, rec["id"]].append(int(rec["market_cap"]))
    days = defaultdict(dict)
    for (day, id_), found in prices.items():
        if sum(found) > 0:
            days[day][id_] = (float(sum(found) / len(found)), max(caps.get((day, id_), [0])))
    return dict(sorted(days.items()))


def test_market_trend(spark, tables, scratch):
    days, level, before, index = priced_days(tables), 100.0, None, {}
    for day, now in days.items():
        if before:
            both = [(before[i][1], now[i][0] / before[i][0]) for i in now if i in before and before[i][1] > 0]
            level *= sum(cap * move for cap, move in both) / sum(cap for cap, _ in both) if both else 1
        index[day], before = level, now
    scores = defaultdict(list)
    for a in brute.articles(tables["responses"], tables["specs"]).values():
        if a["published"]:
            scores[a["published"].date()].append(a["overall_score"])
    found = {r.day: r for r in coins.market_trend(spark, tables["folder"], f"{scratch}/trend").collect()}
    assert set(found) == set(index) | set(scores)
    mood = {day: [s for s in found_scores if s is not None] for day, found_scores in scores.items()}
    mood = {day: sum(s) / len(s) if s else None for day, s in mood.items()}

    def mean(values, day):
        known = [values[day - k * DAY] for k in range(7) if values.get(day - k * DAY) is not None]
        return pytest.approx(sum(known) / len(known)) if known else None

    for day, r in found.items():
        assert (r.coins, r.articles) == (len(days.get(day, {})), len(scores.get(day, [])))
        assert r.index_level == (pytest.approx(index[day]) if day in index else None) and r.index_ma7 == mean(index, day)
        assert r.avg_score == (pytest.approx(mood[day]) if mood.get(day) is not None else None) and r.score_ma7 == mean(mood, day)
    again = coins.market_trend(spark, tables["folder"], f"{scratch}/trend")
    assert again.count() == len(found)


def partners(moves, least_days, top):
    """``moves``: day to change, by coin."""
    out = {}
    for a, x in moves.items():
        near = []
        for b, y in moves.items():
            both = sorted(set(x) & set(y))
            left, right = np.array([x[d] for d in both]), np.array([y[d] for d in both])
            if a != b and len(both) >= least_days and len(set(left)) > 1 and len(set(right)) > 1:
                left, right = left - left.mean(), right - right.mean()
                near.append((-round(float(left @ right / np.sqrt(left @ left) / np.sqrt(right @ right)), 9), b, len(both)))
        for rank, (value, b, days) in enumerate(sorted(near)[:top], 1):
            out[a, rank] = (b, days, -value)
    return out


def test_coins_that_move_together(spark, tables):
    trend = coins.price_trend(spark, tables["folder"])
    moves = defaultdict(dict)
    for r in trend.collect():
        if r.prev_date == r.run_date - DAY and r.change_pct is not None:
            moves[r.id][r.run_date] = r.change_pct
    found = {(r.id, r["rank"]): (r.partner, r.days, pytest.approx(r.correlation, abs=2e-9)) for r in market.coin_comovement(trend).collect()}
    assert partners(moves, 20, 5) == found


def test_blocks_of_coins_miss_no_partner(spark, monkeypatch):
    monkeypatch.setattr(market, "BLOCK", 7)
    rng = np.random.default_rng(4)
    start, moves = dt.date(2024, 1, 1), defaultdict(dict)
    base = rng.normal(0, 3, (5, 40))
    for c in range(45):
        for d in range(40):
            if rng.random() < 0.8:
                # Made-up changes: copies of each other, some that never change, some that change once.
                still = 1.5 if c % 9 == 0 else 1.5 + (d == 7) if c % 9 == 1 else None
                moves[f"c{c}"][start + d * DAY] = still if still is not None else float(base[c % 5, d] * (1 if c % 2 else 100) + rng.normal() * (c % 3) * 1e-3)
    rows = [(i, d, d - DAY, x) for i, days in moves.items() for d, x in days.items()] + [("c2", start + 50 * DAY, start, 7.0), ("c2", start + 60 * DAY, start + 59 * DAY, float("inf"))]
    trend = spark.createDataFrame(rows, "id string, run_date date, prev_date date, change_pct double")
    found = {(r.id, r["rank"]): (r.partner, r.days, pytest.approx(r.correlation, abs=2e-9)) for r in market.coin_comovement(trend).collect()}
    assert partners(moves, 20, 5) == found
    assert market.coin_comovement(trend.limit(0)).collect() == []


def test_trending_terms(spark, tables):
    titles = defaultdict(list)
    for a in brute.articles(tables["responses"], tables["specs"]).values():
        if a["published"]:
            titles[a["published"].date()].append({t for t in re.findall(r"[^\W_]+", (a["title"] or "").lower())})
    expected = {}
    for day, terms in titles.items():
        week = [t for k in range(1, 8) for t in titles.get(day - k * DAY, [])]
        if week:
            now, past = Counter(t for ts in terms for t in ts), Counter(t for ts in week for t in ts)
            surges = sorted((-(n - Fraction(len(terms) * past[t], len(week))), t, n) for t, n in now.items())
            for rank, (surge, term, n) in enumerate([s for s in surges if s[0] < 0][:10], 1):
                expected[day, rank] = (term, n, pytest.approx(float(n + surge)), pytest.approx(float(-surge)))
    found = {(r.day, r["rank"]): (r.term, r.articles, r.expected, r.surge) for r in news.trending_title_terms(spark, tables["folder"]).collect()}
    assert found == expected


def test_planned_requests_of_tables(spark, tables):
    for day in (dt.date(2024, 3, 31), dt.date(2024, 2, 20)):
        expected = {}
        for feed, spec in tables["specs"].items():
            keys = {r["request_key"] for r in tables["requests"] if r["feed"] == feed and r["run_date"] == day - DAY} or {feed}
            for key in keys:
                known = [r for r in tables["requests"] if (r["feed"], r["request_key"]) == (feed, key) and r["run_date"] < day and r["params"] is not None]
                newest = max(known, key=lambda r: (r["run_date"], "&".join(f"{k}={v}" for k, v in sorted(r["params"].items()))), default={"params": None})
                for k in range(0, 1440, spec["poll_minutes"]):
                    due = dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=k)
                    expected[feed, key, due] = (day, spec["base_url"], newest["params"], spec["auth_mode"], spec["auth_name"], spec["secret_env"])
        found = {tuple(r)[:2] + (r.due_at,): (r.run_date, *tuple(r)[4:]) for r in raw.planned_requests(spark, tables["folder"], day).collect()}
        assert found == expected


def test_plan_of_specs_alone_can_be_fetched(spark, scratch, monkeypatch):
    # Made-up credentials for a stand-in vendor.
    for spec in VENDOR_FEEDS.values():
        if spec.secret_env:
            monkeypatch.setenv(spec.secret_env, "made-up")
            spark.sparkContext.environment[spec.secret_env] = "made-up"
    none = spark.createDataFrame([], "feed string, request_key string, run_date date, params map<string,string>")
    day = dt.date(2024, 5, 1)
    plan = plan_requests(VENDOR_FEEDS, none, day)
    assert {(r.feed, r.request_key, r.params) for r in plan.collect()} == {(f, f, None) for f in VENDOR_FEEDS}

    def vendor(call):
        return Answer(200, f"{call.url} {sorted(call.params)} {sorted(call.headers)}")

    bodies = {r.feed: r.body for r in fetch_feeds(plan, VENDOR_FEEDS, vendor).collect()}
    assert bodies["news_sentiment"].endswith("?function=NEWS_SENTIMENT ['apikey'] []")
    assert bodies["coin_ranking"].endswith("/coins [] ['x-access-token']") and bodies["coin_list"].endswith("/list [] []")

    store_plan(plan, f"{scratch}/plan")
    store_plan(plan_requests(VENDOR_FEEDS, none, day + DAY), f"{scratch}/plan")
    store_plan(plan.where("feed = 'coin_list'"), f"{scratch}/plan")
    stored = spark.read.parquet(f"{scratch}/plan").groupBy("run_date").count().collect()
    assert {r.run_date: r["count"] for r in stored} == {day: 1, day + DAY: 3}


def test_conflicting_parameters_and_short_polls(spark):
    day = dt.date(2024, 3, 31)
    specs = {"news_sentiment": FeedSpec("news_sentiment", base_url="https://news.example/q", poll_minutes=500)}
    rows = [("news_sentiment", "a", day - DAY, None), ("news_sentiment", "a", day - 3 * DAY, {"z": "1", "b": "2"}), ("news_sentiment", "a", day - 3 * DAY, {"b": "3"}), ("news_sentiment", "a", day, {"later": "x"})]
    plan = plan_requests(specs, spark.createDataFrame(rows, "feed string, request_key string, run_date date, params map<string,string>"), day).orderBy("due_at").collect()
    assert [(r.due_at.hour, r.due_at.minute, r.params) for r in plan] == [(0, 0, {"b": "3"}), (8, 20, {"b": "3"}), (16, 40, {"b": "3"})]
