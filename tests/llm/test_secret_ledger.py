"""Secrets against plain patterns, and a ledger that spares what it knows. All credentials are made up."""

import re

from pyspark.sql import functions as F

from feedlake.jobs import read_table
from feedlake.llm.secret_ledger import RULES, scan_secrets
from feedlake.storage import work_dir
from tests.conftest import data_dir

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
BASE = [("assign", ASSIGN, lambda m: len(m[2]) >= 6), ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20), ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]


def expected(text):
    spans = [(m.start(), turn, m.end(), kind) for turn, (kind, pattern, good) in enumerate(BASE) for m in pattern.finditer(text or "") if good(m)]
    return sorted(spans)


def base(secrets):
    return [tuple(s) for s in secrets if s.kind != "private_key"]


def test_documents_equal_plain_patterns(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = scan_secrets(docs, work_dir(spark, "ledger")).collect()
    assert len(rows) == len(texts) and any(r.secrets for r in rows)
    for r in rows:
        assert base(r.secrets) == expected(texts[r.doc_id])


def test_odd_texts(spark):
    key = "AKIA" + "Q7" * 8
    texts = [
        None,
        "",
        "é😀 password=token:abcdefgh secret = 'abc' Token: \"x.y-z=123\"",
        f"{key} AKIAshort {key}x AKIA{key}",
        "deadbeef" * 3 + " " + "deadbeef" * 2 + " 0x" + "0" * 30,
        "api_key=secret=deadbeefdeadbeefdeadbeefdeadbeef apikey:1234567",
        "a" * 300_000 + " password=" + "b" * 100_000,
        "token=abcdef " * 20_000,
        "-----BEGIN RSA PRIVATE KEY-----",
    ]
    docs = spark.createDataFrame([(i % 8, t, "clash") for i, t in enumerate(texts)] + [(None, texts[3], "b")], "doc_id long, text string, blob string")
    rows = scan_secrets(docs, work_dir(spark, "ledger")).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, base(r.secrets)) for r in rows) == sorted([(i % 8, expected(t)) for i, t in enumerate(texts)] + [(-1, expected(texts[3]))])
    assert ["private_key"] in [[s.kind for s in r.secrets] for r in rows]
    assert scan_secrets(docs.limit(0), work_dir(spark, "ledger")).collect() == []


def test_only_unseen_contents_and_rules_are_scanned(spark):
    ledger = work_dir(spark, "ledger")
    versions = [("a.cfg", 1, "password=hunter22"), ("a.cfg", 2, "nothing"), ("b.cfg", 1, "password=hunter22")]
    first = spark.createDataFrame(versions, "path string, revision int, text string")
    rows = scan_secrets(first, ledger, keys=("path", "revision")).collect()
    assert sorted((r.path, r.revision) for r in rows if r.secrets) == [("a.cfg", 1), ("b.cfg", 1)]

    def scans():
        return {(r.kind, r.version): r.contents for r in spark.read.parquet(ledger).groupBy("kind", "version").agg(F.count("*").alias("contents")).collect()}

    assert scans()["assign", 1] == 2
    second = first.unionByName(spark.createDataFrame([("a.cfg", 3, "token: 0123456789")], first.schema))
    assert sum(bool(r.secrets) for r in scan_secrets(second, ledger, keys=("path", "revision")).collect()) == 3
    assert scans()["assign", 1] == 3
    changed = (RULES[0]._replace(version=2, least=10), *RULES[1:])
    assert [r.revision for r in scan_secrets(second, ledger, keys=("path", "revision"), rules=changed).collect() if r.secrets] == [3]
    assert scans() == {("assign", 1): 3, ("assign", 2): 3, ("access", 1): 3, ("hex", 1): 3, ("private_key", 1): 3}
