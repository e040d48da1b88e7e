"""Streaming jobs over the raw zone equal their batch counterparts, whatever the batching."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlake.operators import payloads
from feedlake.operators.payloads import with_verdict
from feedlake.sinks.raw_zone import land_raw
from feedlake.sources.specs import load_specs
from feedlake.sinks import keyed_tables as tables
from feedlake.streaming import raw_streams
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def source(spark):
    folder = data_dir("sf0.01")
    raw = spark.read.parquet(f"{folder}/responses.parquet")
    specs = load_specs(spark.read.parquet(f"{folder}/feed_specs.parquet"))
    # Land newest fetches first, so older rows arrive late.
    slot = F.pmod(F.month("fetched_at") + 1, F.lit(3))
    parts = [raw.where(slot == i) for i in range(3)]
    return raw, specs, parts


def run_in_batches(spark, scratch, parts, start):
    root, checkpoint, target = f"{scratch}/raw", f"{scratch}/ckpt", f"{scratch}/out"
    for part in parts:
        land_raw(part, root)
        start(spark, root, target, checkpoint)
    # A rerun with nothing new must change nothing.
    start(spark, root, target, checkpoint)
    return target


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_verdict_counts_equal_batch(spark, scratch, source):
    raw, specs, parts = source
    target = run_in_batches(spark, scratch, parts, lambda s, r, t, c: raw_streams.stream_verdict_counts(s, r, specs, t, c))
    expected = with_verdict(raw, specs).groupBy("feed", "verdict").agg(F.count(F.lit(1)).alias("n"))
    assert rows(spark.read.parquet(target).select("feed", "verdict", "n")) == rows(expected)


def test_snapshot_upsert_equals_latest_snapshot(spark, scratch, source):
    raw, specs, parts = source
    target = run_in_batches(spark, scratch, parts, lambda s, r, t, c: raw_streams.snapshot_upsert_stream(s, r, specs, t, c))
    got = tables.read_upserted(spark, target, raw_streams.SNAPSHOT_SCHEMA).select(*payloads.SNAPSHOT_COLS)
    assert rows(got) == rows(payloads.latest_snapshot(raw, specs))


def test_hourly_fetches_equal_batch(spark, scratch, source):
    raw, specs, parts = source
    target = run_in_batches(spark, scratch, parts, lambda s, r, t, c: raw_streams.hourly_fetches(s, r, specs, t, c))
    got = tables.read_upserted(spark, target, "feed string").select("feed", "window_start", "fetches", "ok", "failed")
    v = with_verdict(raw, specs)
    failed = F.col("status").isNull() | (F.col("status") < 200) | (F.col("status") > 299)
    exp = v.groupBy("feed", F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("fetches"), F.count(F.when(F.col("verdict") == "ok", 1)).alias("ok"), F.count(F.when(failed, 1)).alias("failed")
    )
    assert rows(got) == rows(exp)


def test_new_articles_equal_batch_minimum(spark, scratch, source):
    raw, specs, parts = source
    target = run_in_batches(spark, scratch, parts, lambda s, r, t, c: raw_streams.new_articles_stream(s, r, specs, t, c))
    got = tables.read_upserted(spark, target, "id bigint").select("id", "first_seen", "request_key")
    from feedlake.operators.news import news_records

    recs = news_records(raw, specs)
    exp = recs.groupBy("id").agg(F.min(F.struct("fetched_at", "request_key")).alias("m")).select("id", "m.fetched_at", "m.request_key")
    assert rows(got) == rows(exp)


def test_hourly_late_drop_discards_rows_after_their_window_closed(spark, scratch):
    import datetime as dt

    from feedlake.sinks.raw_zone import RAW_SCHEMA
    from feedlake.sources.specs import FeedSpec

    specs = {"news": FeedSpec(feed="news", record_path="$.items", require_array=True)}
    day = dt.date(2024, 1, 1)

    def rows(*times):
        return spark.createDataFrame([("news", f"k{i}", day, t, 200, 1, None, '{"items":[]}') for i, t in enumerate(times)], RAW_SCHEMA)

    def at(h, m=0):
        return dt.datetime(2024, 1, 1, h, m)

    root, checkpoint, target = f"{scratch}/raw", f"{scratch}/ckpt", f"{scratch}/out"
    batches = [
        rows(at(6, 5), at(6, 40), at(7, 10)),
        rows(at(10, 30)),  # moves the watermark to 08:30 (two hours of lateness)
        rows(at(6, 50), at(9, 15)),  # 06:50 arrives after its window closed; 09:15 is late but in time
        rows(at(13, 0)),  # closes every window up to 11:00
    ]
    for batch in batches:
        land_raw(batch, root)
        raw_streams.hourly_fetches_closed(spark, root, specs, target, checkpoint)
    out = {r.window_start: r.fetches for r in spark.read.parquet(target).collect()}
    assert out == {at(6): 2, at(7): 1, at(9): 1, at(10): 1}
