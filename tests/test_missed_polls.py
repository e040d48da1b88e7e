"""Missed polls at the edges of a day, across restarts."""

from __future__ import annotations

import datetime as dt

from feedlake.streaming.missed_polls import missed_poll_alerts

DAY, NEXT = dt.date(2024, 3, 1), dt.datetime(2024, 3, 2)


def test_alerts_come_once_and_not_before_the_deadline(spark, scratch):
    asked = spark.createDataFrame([("news", k, DAY) for k in ("good", "failed", "late", "nothing", "failed")], "feed string, request_key string, run_date date")
    schema = "feed string, request_key string, fetched_at timestamp_ntz, arrived_at timestamp_ntz, status int"
    second = dt.timedelta(seconds=1)
    noon = dt.datetime(2024, 3, 1, 12)
    slices = [
        [("news", "good", noon, noon, 503), ("news", "failed", noon, noon, None), ("news", "unasked", noon, noon, 500)],
        # The same arrival time as before isn't late; a fetch on the day before doesn't count.
        [("news", "good", noon, noon, 204), ("news", "failed", noon, noon, 300), ("news", "nothing", noon - dt.timedelta(days=1), noon, 200), ("news", "late", noon, NEXT - second, 404)],
        [("news", "late", noon, NEXT, 200)],
        [("news", "failed", noon, NEXT + second, 200)],
    ]
    asked.write.parquet(f"{scratch}/asked")
    found = []
    for rows in slices:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/landings")
        streams = spark.readStream.schema(asked.schema).parquet(f"{scratch}/asked"), spark.readStream.schema(schema).parquet(f"{scratch}/landings")
        missed_poll_alerts(*streams, f"{scratch}/alerts", f"{scratch}/checkpoint")
        alerts = spark.read.schema("feed string, request_key string, run_date date, deadline timestamp_ntz, failed bigint").parquet(f"{scratch}/alerts")
        found.append(sorted((r.request_key, r.deadline, r.failed) for r in alerts.collect()))
    missed = [("failed", NEXT, 2), ("late", NEXT, 1), ("nothing", NEXT, 0)]
    assert found == [[], [], missed, missed]
