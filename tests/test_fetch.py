"""The executor-side fetcher: credentials, retries, errors and one call per attempt."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from feedlake.operators.fetch_reports import retry_outcomes
from feedlake.sources import fetch
from feedlake.sources.fetch import Answer, fetch_feeds
from feedlake.sources.specs import FeedSpec

# A made-up credential value; no real service sees it.
SECRET = "not-a-real-token-123"

SPECS = {
    "q": FeedSpec(feed="q", auth_mode="query", auth_name="token", secret_env="FEEDLAKE_TEST_TOKEN", retries=1),
    "h": FeedSpec(feed="h", auth_mode="header", auth_name="X-Token", secret_env="FEEDLAKE_TEST_TOKEN", retries=1),
    "n": FeedSpec(feed="n", auth_mode="none", retries=1),
}

SCHEMA = "feed string, request_key string, run_date date, url string, params map<string,string>, auth_mode string, auth_name string, secret_env string, plan string"


class ScriptedTransport:
    """Answers by the request's ``plan``: a comma list of outcomes per attempt (a status or 'raise').
    Counts every call in a Spark accumulator and checks the credential is where it should be."""

    def __init__(self, calls):
        self.calls = calls

    def __call__(self, call):
        self.calls.add(1)
        row = call.context
        if row["auth_mode"] == "query" and call.params.get("token") != SECRET:
            return Answer(401, "")
        if row["auth_mode"] == "header" and call.headers.get("X-Token") != SECRET:
            return Answer(401, "")
        steps = row["plan"].split(",")
        step = steps[min(call.attempt, len(steps)) - 1]
        if step == "raise":
            raise ConnectionError("could not reach https://vendor.example/?token=" + SECRET)
        return Answer(int(step), '{"items":[]}')


def requests(spark):
    day = dt.date(2024, 1, 1)
    rows = [
        ("q", "ok", day, "https://q.example", {"a": "1"}, "query", "token", "FEEDLAKE_TEST_TOKEN", "200"),
        ("q", "ok", day, "https://q.example", {"a": "1"}, "query", "token", "FEEDLAKE_TEST_TOKEN", "200"),
        ("h", "retry", day, "https://h.example", None, "header", "X-Token", "FEEDLAKE_TEST_TOKEN", "503,200"),
        ("h", "down", day, "https://h.example", None, "header", "X-Token", "FEEDLAKE_TEST_TOKEN", "raise,raise"),
        ("h", "limited", day, "https://h.example", None, "header", "X-Token", "FEEDLAKE_TEST_TOKEN", "429,429,200"),
        ("n", "missing", day, "https://n.example", None, "none", None, None, "404"),
        ("q", "nokey", day, "https://q.example", None, "query", "token", "FEEDLAKE_TEST_UNSET", "200"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_bodies_are_handed_on_by_size(monkeypatch):
    monkeypatch.setattr(fetch, "HELD_CHARACTERS", 100)
    run = fetch._fetch_partitions(lambda call: Answer(200, "x" * 60), {}, 0, dt.datetime(2024, 1, 1), (), 0.0)
    asked = pd.DataFrame({"feed": "n", "request_key": list("abcde"), "url": "https://n.example"})
    frames = list(run(iter([asked])))
    assert [list(f["request_key"]) for f in frames] == [["a", "b"], ["c", "d"], ["e"]]


def test_fetch(spark):
    os.environ["FEEDLAKE_TEST_TOKEN"] = SECRET
    spark.sparkContext.environment["FEEDLAKE_TEST_TOKEN"] = SECRET
    calls = spark.sparkContext.accumulator(0)
    out = fetch_feeds(requests(spark), SPECS, ScriptedTransport(calls), fetched_at=dt.datetime(2024, 1, 1, 6))
    got = {r.request_key: (r.status, r.attempts, r.error) for r in out.collect()}
    assert got == {
        "ok": (200, 1, None),
        "retry": (200, 2, None),
        "down": (None, 2, "ConnectionError"),
        "limited": (429, 2, None),
        "missing": (404, 1, None),
        "nokey": (401, 1, None),
    }
    assert calls.value == 1 + 2 + 2 + 2 + 1 + 1
    out.count()
    out.collect()
    assert calls.value == 9, "reusing the result must not call the vendor again"
    text = " ".join(str(v) for r in out.collect() for v in r)
    assert SECRET not in text
    assert SECRET not in out._jdf.queryExecution().toString()
    outcomes = {(r.feed, r.outcome): r.n for r in retry_outcomes(out).collect()}
    assert outcomes == {("q", "first_try"): 1, ("h", "after_retry"): 1, ("h", "failed"): 2, ("n", "failed"): 1, ("q", "auth_failed"): 1}
