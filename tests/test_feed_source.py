"""The feeds data source against the table of fetched requests, with a stand-in vendor that logs its calls."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

from feedlake.sources.feed_source import register_feeds
from feedlake.sources.fetch import Answer, fetch_feeds
from feedlake.sources.specs import FeedSpec

DAY = dt.date(2024, 3, 1)
SPECS = {"news": FeedSpec("news", retries=1, poll_minutes=480), "coins": FeedSpec("coins", retries=0)}
SCHEMA = "feed string, request_key string, run_date date, url string, params map<string,string>, auth_mode string, auth_name string, secret_env string"


def vendor(folder):
    """Answers 503 to the first attempt of keys ending in 1, raises for keys ending in 2; one file per call."""

    def send(call):
        key = call.context["request_key"]
        with open(os.path.join(folder, f"{key}-{call.attempt}-{uuid.uuid4().hex}"), "w"):
            pass
        if key.endswith("2"):
            raise TimeoutError("made up")
        return Answer(503, "busy") if key.endswith("1") and call.attempt == 1 else Answer(200, f"{call.url} {sorted(call.params.items())}")

    return send


def calls(folder):
    return Counter(name.rsplit("-", 1)[0] for name in os.listdir(folder))


def requests(spark):
    rows = [(f, f"{f}{k}", DAY, f"https://{f}.example", {"page": str(k)}, "none", None, None) for f in SPECS for k in range(4)]
    return spark.createDataFrame(rows + rows[:3], SCHEMA)


def test_batch_read_equals_the_fetched_table(spark, tmp_path):
    at = dt.datetime(2024, 3, 1, 6)
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    register_feeds(spark, requests(spark), SPECS, vendor(str(tmp_path / "a")))
    read = spark.read.format("feeds").option("parallelism", 3).option("until", at.isoformat()).load()
    fetched = fetch_feeds(requests(spark), SPECS, vendor(str(tmp_path / "b")), at)
    assert read.schema == fetched.schema
    assert sorted(map(str, read.collect())) == sorted(map(str, fetched.collect()))
    assert calls(tmp_path / "a") == calls(tmp_path / "b") == Counter([f"news{k}-1" for k in range(4)] + [f"coins{k}-1" for k in range(4)] + ["news1-2", "news2-2"])


def test_stream_sends_what_came_due_once(spark, tmp_path, scratch):
    (tmp_path / "a").mkdir()
    register_feeds(spark, requests(spark), SPECS, vendor(str(tmp_path / "a")))

    def run(until):
        source = spark.readStream.format("feeds").option("start", "2024-03-01T00:00:00").option("until", until).load()
        query = source.writeStream.format("parquet").option("path", f"{scratch}/landed").option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
        return Counter((r.feed, r.run_date.day) for r in spark.read.parquet(f"{scratch}/landed").collect())

    # News is due at 0, 8 and 16 o'clock, coins at midnight.
    assert run("2024-03-01T09:00:00") == {("news", 1): 4}
    assert run("2024-03-01T09:00:00") == {("news", 1): 4}
    assert run("2024-03-02T08:00:00") == {("news", 1): 8, ("news", 2): 8, ("coins", 2): 4}
    assert calls(tmp_path / "a")["news0-1"] == 4 and calls(tmp_path / "a")["coins1-1"] == 1
