"""Quality reports against plain-Python statements over the tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from feedlake.operators import quality
from feedlake.sources.specs import load_specs
from tests import brute
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=("sf0.01", "odd"))
def t(request, spark):
    folder = data_dir(request.param)
    specs_rows = brute.spec_dicts(spark, folder)
    responses = brute.load_rows(spark, folder, "responses")
    for r in responses:
        r["verdict"] = brute.verdict(r["status"], r["body"], specs_rows.get(r["feed"]))
    return {
        "raw": spark.read.parquet(f"{folder}/responses.parquet"),
        "requests_df": spark.read.parquet(f"{folder}/requests.parquet"),
        "specs": load_specs(spark.read.parquet(f"{folder}/feed_specs.parquet")),
        "rows": responses,
        "requests": brute.load_rows(spark, folder, "requests"),
        "spec_rows": specs_rows,
    }


def test_fetch_health(t):
    got = {(r.feed, r.run_date): tuple(r)[2:] for r in quality.fetch_health_daily(t["requests_df"], t["raw"], t["specs"]).collect()}
    planned = {(r["feed"], r["request_key"], r["run_date"]) for r in t["requests"]}
    landed = defaultdict(list)
    for r in t["rows"]:
        landed[(r["feed"], r["request_key"], r["run_date"])].append(r)
    days = {(f, d) for f, _, d in planned} | {(f, d) for f, _, d in landed}
    exp = {}
    for f, d in days:
        keys_p = {k for k in planned if k[0] == f and k[2] == d}
        keys_l = {k: v for k, v in landed.items() if k[0] == f and k[2] == d}
        exp[(f, d)] = (
            len(keys_p),
            len(keys_l),
            sum(any(r["verdict"] == "ok" for r in v) for v in keys_l.values()),
            sum(r["attempts"] > 1 for v in keys_l.values() for r in v),
            len(keys_p - set(keys_l)),
            sum(all(r["fetched_at"].date() > d for r in v) for v in keys_l.values()),
        )
    assert got == exp


def test_stale_requests(t):
    got = {(r.feed, r.request_key): (r.last_ok_at, r.last_try_at, r.last_verdict, r.stale_days) for r in quality.stale_requests(t["raw"], t["specs"]).collect()}
    by_key = defaultdict(list)
    for r in t["rows"]:
        by_key[(r["feed"], r["request_key"])].append(r)
    order = brute.VERDICTS
    exp = {}
    for k, rs in by_key.items():
        oks = [r["fetched_at"] for r in rs if r["verdict"] == "ok"]
        last = max(r["fetched_at"] for r in rs)
        if not oks or max(oks) == last:
            continue
        verdict = min((r["verdict"] for r in rs if r["fetched_at"] == last), key=order.index)
        exp[k] = (max(oks), last, verdict, (last.date() - max(oks).date()).days)
    assert got == exp


def test_failure_streaks(t):
    got = sorted(tuple(r) for r in quality.failure_streaks(t["requests_df"], t["raw"], t["specs"]).collect())
    good = {(r["feed"], r["request_key"], r["run_date"]) for r in t["rows"] if r["verdict"] == "ok"}
    days = defaultdict(set)
    for r in t["requests"]:
        days[(r["feed"], r["request_key"])].add(r["run_date"])
    exp = []
    for (f, k), ds in days.items():
        run = []
        for d in sorted(ds) + [None]:
            if d is not None and (f, k, d) not in good:
                run.append(d)
                continue
            if len(run) >= 2:
                exp.append((f, k, run[0], run[-1], len(run)))
            run = []
    assert got == sorted(exp)


def test_records_per_day_and_schema_drift(t):
    per_day = defaultdict(lambda: [0, 0, 0, 0])
    fields = {}
    totals = defaultdict(int)
    for r in t["rows"]:
        if r["verdict"] != "ok":
            continue
        recs = brute.records(r["body"], t["spec_rows"][r["feed"]])
        s = per_day[(r["feed"], r["run_date"])]
        s[0] += 1
        s[1] += len(recs)
        s[2] = max(s[2], len(recs))
        s[3] += len(recs) == 0
        for rec in recs:
            totals[r["feed"]] += 1
            if isinstance(rec, dict):
                for key in rec:
                    f = fields.setdefault((r["feed"], key), [r["run_date"], r["run_date"], 0])
                    f[0], f[1], f[2] = min(f[0], r["run_date"]), max(f[1], r["run_date"]), f[2] + 1
    got = {(r.feed, r.run_date): [r.ok_rows, r.records, r.max_records, r.empty_rows] for r in quality.records_per_day(t["raw"], t["specs"]).collect()}
    assert got == dict(per_day)
    drift = {(r.feed, r.field): (r.first_seen, r.last_seen, r.records, r.share) for r in quality.schema_drift(t["raw"], t["specs"]).collect()}
    assert drift == {k: (a, b, n, pytest.approx(n / totals[k[0]])) for k, (a, b, n) in fields.items()}


def test_body_size_quantiles_within_rank_tolerance(t):
    lengths = defaultdict(list)
    for r in t["rows"]:
        if r["verdict"] == "ok":
            lengths[r["feed"]].append(len(r["body"]))
    for r in quality.body_size_quantiles(t["raw"], t["specs"]).collect():
        xs = sorted(lengths[r.feed])
        n = len(xs)
        assert r.n == n and r.max_len == xs[-1]
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(round(p * n, 9))
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks, (r.feed, p, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (r.feed, p, got, target)
