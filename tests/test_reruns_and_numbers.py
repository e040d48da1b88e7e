"""Results that no longer hold are replaced; numbers are read strictly; equal paths are recognised."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlake.functions import json as J
from feedlake.storage import overlaps


def test_only_written_numbers_count(spark):
    cases = {'"NaN"': (None, None), '"Infinity"': (None, None), '"1d"': (None, None), "2.000000001": (2.000000001, None), '" 2.50 "': (2.5, None), "3.0": (3.0, 3), '"7"': (7.0, 7), "true": (None, None), "12345678901234567890123456789012345": (1.2345678901234568e34, 12345678901234567890123456789012345)}
    rows = spark.createDataFrame([(v,) for v in cases], "v string").withColumn("rec", F.parse_json(F.format_string('{"n":%s}', "v")))
    got = {r.v: (r.d, None if r.i is None else int(r.i)) for r in rows.select("v", J.number(F.col("rec"), "n").alias("d"), J.integer(F.col("rec"), "n", dtype="decimal(38,0)").alias("i")).collect()}
    assert got == cases


def test_plain_and_qualified_paths_overlap():
    assert overlaps("/lake/in", "hdfs://name/lake/in/out", "hdfs://name")
    assert overlaps("/lake/in", "hdfs:///lake/in/out", "hdfs://name")
    assert not overlaps("/lake/in", "file:///lake/in/out", "hdfs://name")
    assert not overlaps("/lake/in", "/lake/inner")
