"""JSON scan, JSON overwrite and the count job."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedlake.operators.tables import group_count, project
from feedlake.plans.count_job import count_job
from feedlake.sinks.json_files import json_overwrite
from feedlake.sources.json_files import json_scan


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


# Made-up lines: repeated, case-differing, non-ASCII, empty, null and absent keys, and a broken line.
KEY_LINES = '{"k":"a","v":1}\n{"k":"a","v":null}\n{"k":"A","v":2}\n{"k":"é","v":3}\n{"k":"","v":4}\n{"k":null,"v":5}\n{"v":6}\n{broken\n'


def test_group_count_groups(spark, scratch):
    src = os.path.join(scratch, "in")
    write(src, "data.csv", KEY_LINES)
    counts = {r.k: r["count"] for r in group_count(project(json_scan(spark, src), "k", "v"), "k").collect()}
    assert counts == {"a": 2, "A": 1, "é": 1, "": 1, None: 3}


def test_count_job_writes_null_group_without_key(spark, scratch):
    src, dst = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    write(src, "landed.csv", KEY_LINES)
    back = count_job(spark, src, dst, cols=("k", "v"), key="k")
    assert sorted(("<null>" if r.k is None else r.k, r["count"]) for r in back.collect()) == sorted([("a", 2), ("A", 1), ("é", 1), ("", 1), ("<null>", 3)])
    lines = []
    for name in os.listdir(dst):
        if name.startswith("part-"):
            with open(os.path.join(dst, name), encoding="utf-8") as fh:
                lines.extend(x.strip() for x in fh if x.strip())
    assert '{"count":3}' in lines


def test_count_job_refuses_overlapping_output(spark, scratch):
    src = os.path.join(scratch, "in")
    write(src, "landed.csv", KEY_LINES)
    with pytest.raises(ValueError):
        count_job(spark, src, os.path.join(src, "out"), cols=("k", "v"), key="k")
    with pytest.raises(ValueError):
        count_job(spark, src, src, cols=("k", "v"), key="k")


def test_count_job_fails_on_unknown_column(spark, scratch):
    src = os.path.join(scratch, "in")
    write(src, "landed.csv", KEY_LINES)
    with pytest.raises(AnalysisException, match="UNRESOLVED_COLUMN"):
        count_job(spark, src, os.path.join(scratch, "out"), cols=("k", "nope"), key="k")
    assert not os.path.exists(os.path.join(scratch, "out"))


@pytest.mark.parametrize(
    "text,multiline,rows",
    [
        ('[{"a":1},{"a":2}]\n', False, 2),
        ('{"r":{"c":[{"a":1},{"a":2}]}}\n', False, 1),
        ('{\n  "a": 1\n}\n', True, 1),
        ('{"a":1}\n{"a":2}\n', True, 1),
        ('{"a":1}\n{"a":2}\n', False, 2),
    ],
)
def test_scan_shapes(spark, scratch, text, multiline, rows):
    src = os.path.join(scratch, "in")
    write(src, "x.csv", text)
    assert json_scan(spark, src, multiline=multiline).count() == rows


def test_scan_indented_without_multiline_is_corrupt(spark, scratch):
    src = os.path.join(scratch, "in")
    write(src, "x.csv", '{\n  "a": 1\n}\n')
    assert json_scan(spark, src).columns == ["_corrupt_record"]


def test_scan_empty_file_has_no_columns(spark, scratch):
    src = os.path.join(scratch, "in")
    write(src, "x.csv", "")
    assert json_scan(spark, src).columns == []


def test_scan_case_clash(spark, scratch):
    src = os.path.join(scratch, "in")
    write(src, "x.csv", '{"a":1,"A":2}\n')
    with pytest.raises(AnalysisException, match="COLUMN_ALREADY_EXISTS"):
        json_scan(spark, src).collect()


def test_overwrite_replaces_and_keeps_decimals(spark, scratch):
    dst = os.path.join(scratch, "out")
    schema = "id string, price decimal(38,18), note string"
    first = spark.createDataFrame([("a", None, "x"), ("b", None, None)], schema).withColumn("price", F.lit("0.123456789012345678").cast("decimal(38,18)"))
    json_overwrite(first, dst)
    second = first.where(F.col("id") == "b")
    json_overwrite(second, dst)
    back = json_scan(spark, dst, schema=first.schema).collect()
    assert [(r.id, str(r.price), r.note) for r in back] == [("b", "0.123456789012345678", None)]


def test_overwrite_keeps_microseconds(spark, scratch):
    dst = os.path.join(scratch, "out")
    df = spark.sql("SELECT timestamp_ntz'2024-01-31 05:54:29.260123' AS t, timestamp_ntz'2024-01-31 05:54:29' AS u")
    json_overwrite(df, dst)
    assert json_scan(spark, dst, schema=df.schema).collect() == df.collect()


def test_count_scans_only_the_key_and_sums_to_rows(spark, scratch):
    src = os.path.join(scratch, "in")
    write(src, "landed.csv", KEY_LINES)
    data = json_scan(spark, src, schema="k string, v bigint, other string")
    counts = group_count(project(data, "k", "v"), "k")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<k:string>" in plan
    assert sum(r["count"] for r in counts.collect()) == data.count()
