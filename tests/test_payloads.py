"""Verdicts and record parsing of landed responses."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedlake.operators import payloads
from feedlake.sources.specs import FeedSpec, load_specs
from tests import brute
from tests.conftest import data_dir

SPECS = {
    "news": FeedSpec(feed="news", record_path="$.items", require_array=True),
    "ranking": FeedSpec(feed="ranking", record_path="$.result.items", require_array=True),
    "catalog": FeedSpec(feed="catalog", record_path="$", require_array=True),
    "loose": FeedSpec(feed="loose", record_path="$.items", require_array=False),
}

SCHEMA = "feed string, request_key string, run_date date, fetched_at timestamp_ntz, status int, attempts int, error string, body string"


def rows(spark, cases):
    day = dt.date(2024, 1, 1)
    t = dt.datetime(2024, 1, 1, 6, 0, 0)
    data = [(feed, f"k{i}", day, t, status, 1, None, body) for i, (feed, status, body) in enumerate(cases)]
    return spark.createDataFrame(data, SCHEMA)


# Made-up bodies covering each kind of damage.
EDGE_CASES = [
    ("news", None, None, "transport_error"),
    ("news", 429, '{"items":[]}', "http_error"),
    ("news", 500, None, "http_error"),
    ("news", 200, None, "empty"),
    ("news", 200, "", "empty"),
    ("news", 200, " \t\r\n", "empty"),
    ("news", 200, "<html><body>maintenance</body></html>", "malformed"),
    ("news", 200, '{"items":[{"id":1}', "malformed"),
    ("news", 200, '﻿{"items":[]}', "malformed"),
    ("news", 200, '{"items":[]} trailing', "malformed"),
    ("news", 200, '{"items":[]}\n{"items":[]}', "malformed"),
    ("news", 200, '{"items":[{"id":1,"id":2}]}', "malformed"),
    ("news", 200, '{"items":[],"items":[]}', "malformed"),
    ("news", 200, "1],[2", "malformed"),
    ("news", 200, '[1,0],[5', "malformed"),
    ("news", 200, '{"a":NaN}', "malformed"),
    ("news", 200, '{"note":"quota"}', "no_records"),
    ("news", 200, '{"error":"x"}', "no_records"),
    ("news", 200, '{"items":null}', "no_records"),
    ("news", 200, '{"items":5}', "no_records"),
    ("news", 200, '{"items":"none"}', "no_records"),
    ("news", 200, '{"items":{"id":7}}', "no_records"),
    ("news", 200, "null", "no_records"),
    ("news", 200, '{"items":[]}', "ok"),
    ("news", 200, '  {"items":[{"id":1},{"ID":2}]}\n', "ok"),
    ("news", 200, '{"Items":[{"id":1}]}', "no_records"),
    ("ranking", 200, '{"result":{"items":[{"id":"a"}]}}', "ok"),
    ("ranking", 200, '{"result":{"items":null}}', "no_records"),
    ("catalog", 200, '[{"id":"a"},{"id":"b"}]', "ok"),
    ("catalog", 200, '{"error":"x"}', "no_records"),
    ("loose", 200, '{"items":{"id":1}}', "ok"),
    ("loose", 200, '{"items":5}', "no_records"),
    ("unknown", 200, '{"items":[]}', "no_records"),
    ("unknown", 200, "<html>", "malformed"),
]


def test_edge_verdicts(spark):
    df = rows(spark, [(f, s, b) for f, s, b, _ in EDGE_CASES])
    got = payloads.classify_payloads(df, SPECS).orderBy(F.col("request_key").substr(2, 5).cast("int")).select("verdict").collect()
    assert [r.verdict for r in got] == [v for *_, v in EDGE_CASES]


def test_verdicts_equal_python_rules_on_tables(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        specs = load_specs(spark.read.parquet(f"{folder}/feed_specs.parquet"))
        spec_dicts = {k: {"record_path": s.record_path, "require_array": s.require_array} for k, s in specs.items()}
        raw = spark.read.parquet(f"{folder}/responses.parquet")
        got = payloads.classify_payloads(raw, specs).select("feed", "status", "body", "verdict").collect()
        for r in got:
            assert r.verdict == brute.verdict(r.status, r.body, spec_dicts.get(r.feed)), (r.feed, r.status, (r.body or "")[:80])


def test_records_keep_order_and_provenance(spark):
    df = rows(spark, [("news", 200, '{"items":[{"id":1},{"id":2},{"id":3}]}'), ("news", 500, '{"items":[{"id":9}]}')])
    recs = payloads.ok_records(df, SPECS).select("pos", F.try_variant_get("rec", "$.id", "int").alias("id")).orderBy("pos").collect()
    assert [(r.pos, r.id) for r in recs] == [(0, 1), (1, 2), (2, 3)]


def test_parse_payloads_types(spark):
    body = (
        '{"result":{"items":['
        '{"id":"a","symbol":" Ab ","price":"0.123456789012345678","rank":3,"tier":"2"},'
        '{"id":7,"price":12.5,"rank":"n/a","tier":2.5},'
        '{"id":"c","price":"n/a","rank":null,"Tier":1},'
        '{"id":"d","price":true,"rank":"4"}]}}'
    )
    df = rows(spark, [("ranking", 200, body)])
    fields = (("id", "string"), ("symbol", "string"), ("price", "decimal(38,18)"), ("rank", "int"), ("tier", "int"))
    out = payloads.parse_payloads(df, SPECS, fields).orderBy("pos").collect()
    assert [(r.id, r.symbol, r.price, r.rank, r.tier) for r in out] == [
        ("a", " Ab ", Decimal("0.123456789012345678"), 3, 2),
        ("7", None, Decimal("12.5"), None, None),
        ("c", None, None, None, None),
        ("d", None, None, 4, None),
    ]


def test_latest_snapshot_ignores_failures_and_breaks_ties_by_body(spark):
    day = dt.date(2024, 1, 1)
    t1, t2, t3 = (dt.datetime(2024, 1, 1, h) for h in (1, 2, 3))
    data = [
        ("news", "k", day, t1, 200, 1, None, '{"items":[{"id":1}]}'),
        ("news", "k", day, t2, 200, 1, None, '{"items":[{"id":2}]}'),
        ("news", "k", day, t2, 200, 2, None, '{"items":[{"id":3}]}'),
        ("news", "k", day, t3, 500, 2, None, '{"items":[{"id":4}]}'),
        ("news", "k", day, t3, 200, 1, None, "<html>"),
        ("news", "j", day, t1, None, 2, "Timeout", None),
    ]
    df = spark.createDataFrame(data, SCHEMA)
    out = payloads.latest_snapshot(df, SPECS).collect()
    assert len(out) == 1
    assert out[0].request_key == "k" and out[0].fetched_at == t2 and out[0].body == '{"items":[{"id":3}]}'


@pytest.mark.parametrize("lines_body,expected", [('{"id":1}\n\n{"id":2}\n', ("ok", 2)), ('{"id":1}\n{"id":', ("malformed", 1))])
def test_json_lines_bodies(spark, lines_body, expected):
    specs = {"lines": FeedSpec(feed="lines", record_path="$", lines=True, require_array=False)}
    df = rows(spark, [("lines", 200, lines_body)])
    verdict = payloads.classify_payloads(df, specs).first().verdict
    _, records = payloads.payload_columns(specs)
    n = df.select(F.size(records)).first()[0]
    assert verdict == expected[0]
    if verdict == "ok":
        assert n == expected[1]


def test_profile_json_records(spark):
    from feedlake.operators.tables import profile_json_records

    # Made-up records: integers and fractions mix, text and numbers mix, a case-differing name,
    # a nested object, an always-empty array, an always-null field and a non-object record.
    texts = [
        '{"id":1,"score":0.5,"tag":"x","Tag":"y","m":{"a":1,"b":null},"tags":[],"n":null,"topics":[{"topic":"t","relevance":"0.5"}]}',
        '{"id":2,"score":1,"tag":3,"m":{"a":2.5},"tags":[],"n":null}',
        '{"id":3,"m":null,"whole":3.0,"wide":123456789012345678901234,"a.b, c<d":true}',
        "7",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "body string").select(F.parse_json("body").alias("rec"))
    got = {r.path: (r.data_type, r.non_null) for r in profile_json_records(df).collect()}
    assert got == {
        "Tag": ("string", 1),
        "id": ("bigint", 3),
        "m.a": ("double", 2),
        "m.b": ("string", 0),
        "n": ("string", 0),
        "score": ("double", 2),
        "tag": ("string", 2),
        "tags": ("array<string>", 2),
        "topics": ("array<struct<relevance:string,topic:string>>", 1),
        "whole": ("double", 1),
        "wide": ("decimal(24,0)", 1),
        "a.b, c<d": ("boolean", 1),
    }
    assert profile_json_records(df.limit(0)).collect() == []


def test_body_rank_orders_ties_by_body(spark):
    from feedlake.operators.payloads import with_body_rank

    t1, t2 = dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 2)
    data = [("news", "a", dt.date(2024, 1, 1), t, 200, 1, None, b) for t, b in [(t1, "b"), (t1, "a"), (t1, "b"), (t1, None), (t2, "z")]]
    out = with_body_rank(spark.createDataFrame(data, SCHEMA)).select("fetched_at", "body", "_tie").collect()
    tied = sorted((r._tie, r.body or "") for r in out if r.fetched_at == t1)
    assert [body for _, body in tied] == ["", "a", "b", "b"]
    assert len({tie for tie, _ in tied}) == 3 and tied[2][0] == tied[3][0]
    assert [r._tie for r in out if r.fetched_at == t2] == [1]


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    specs = load_specs(spark.read.parquet(f"{folder}/feed_specs.parquet"))
    raw = spark.read.parquet(f"{folder}/responses.parquet")
    outs = []
    for n in (1, 7):
        df = raw.repartition(n)
        verdicts = sorted(tuple(r) for r in payloads.classify_payloads(df, specs).select("feed", "request_key", "fetched_at", "verdict").collect())
        snaps = sorted(tuple(r) for r in payloads.latest_snapshot(df, specs).collect())
        outs.append((verdicts, snaps))
    assert outs[0] == outs[1]
