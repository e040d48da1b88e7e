"""Landing into the raw zone keeps every row and every body exactly."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from feedlake.sinks.raw_zone import RAW_SCHEMA, land_raw, read_raw

# Made-up bodies with a byte-order mark, line breaks, white space, an empty string and a null.
BODIES = ['﻿{"items":[]}', '{"items":[]}\n', "\r\n", "", None, '  {"a":"ü"}  ', '{"items":[]}\n']


def frame(spark):
    t = dt.datetime(2024, 1, 1, 6, 0)
    rows = [("news", f"k{i % 3}", dt.date(2024, 1, 1 + i % 2), t, 200 if b is not None else None, 1, None if b is not None else "Timeout", b) for i, b in enumerate(BODIES)]
    rows.append(rows[0])
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_land_round_trip_and_append(spark, scratch):
    df = frame(spark)
    root = f"{scratch}/raw"
    land_raw(df, root)
    once = Counter(tuple(r) for r in read_raw(spark, root).collect())
    assert once == Counter(tuple(r) for r in df.collect())
    land_raw(df, root)
    twice = Counter(tuple(r) for r in read_raw(spark, root).collect())
    assert twice == Counter({k: 2 * v for k, v in once.items()})


def test_partition_filter_prunes(spark, scratch):
    root = f"{scratch}/raw"
    land_raw(frame(spark), root)
    plan = read_raw(spark, root).where("feed = 'news' AND run_date = DATE'2024-01-02'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "run_date" in plan
