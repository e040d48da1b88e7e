"""Snapshots, per-feed counts and the article table against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlake.operators import news, payloads
from feedlake.sources.specs import load_specs
from tests import brute
from tests.conftest import data_dir

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, spark):
    folder = data_dir(request.param)
    return {
        "folder": folder,
        "raw": spark.read.parquet(f"{folder}/responses.parquet"),
        "specs": load_specs(spark.read.parquet(f"{folder}/feed_specs.parquet")),
        "rows": brute.load_rows(spark, folder, "responses"),
        "spec_rows": brute.spec_dicts(spark, folder),
    }


def test_latest_snapshot(tables):
    got = {(r.feed, r.request_key): (r.fetched_at, r.body) for r in payloads.latest_snapshot(tables["raw"], tables["specs"]).collect()}
    ok = brute.ok_rows(tables["rows"], tables["spec_rows"])
    exp = {k: (r["fetched_at"], r["body"]) for k, r in brute.newest_per(ok, lambda r: (r["feed"], r["request_key"])).items()}
    assert got == exp


def test_articles(tables):
    fields = ("title", "url", "published", "source", "overall_score", "overall_label")
    got = {r.id: r.asDict() for r in news.articles(tables["raw"], tables["specs"], fields).collect()}
    exp = brute.articles(tables["rows"], tables["spec_rows"])
    assert set(got) == set(exp)
    for i, e in exp.items():
        g = got[i]
        for k in fields + ("first_seen", "last_seen", "appearances"):
            assert g[k] == pytest.approx(e[k]) if isinstance(e[k], float) else g[k] == e[k], (i, k, g[k], e[k])
