"""Upserts that stop half-way lose nothing."""

import pytest
from pyspark.sql import functions as F

from feedlake.sinks import keyed_tables as tables

SCHEMA = "id bigint, seen int"


def merge(df):
    return df.groupBy("id").agg(F.max(F.struct("seen", tables.BUCKET)).alias("m")).select("id", "m.seen", f"m.{tables.BUCKET}")


def rows(spark, path):
    return sorted(map(tuple, tables.read_upserted(spark, path, SCHEMA).collect()))


@pytest.mark.parametrize("step", ["_record", "write"])
def test_a_stopped_upsert_can_be_repeated(spark, scratch, monkeypatch, step):
    path = f"{scratch}/table"
    assert rows(spark, path) == []
    first = spark.createDataFrame([(i, 1) for i in range(200)], SCHEMA)
    second = spark.createDataFrame([(i, 2) for i in range(150, 260)], SCHEMA)
    tables.upsert(first, path, ("id",), merge, buckets=8)

    def stop(*args):
        raise InterruptedError

    def broken(df):
        # Some rows are written before a task fails.
        return merge(df).withColumn("seen", F.when(F.col("id") == 155, F.raise_error(F.lit("made up"))).otherwise(F.col("seen")).cast("int"))

    with monkeypatch.context() as m:
        if step == "_record":
            m.setattr(tables, "_record", stop)
        with pytest.raises(Exception):
            tables.upsert(second, path, ("id",), merge if step == "_record" else broken, buckets=8)
    assert rows(spark, path) == [(i, 1) for i in range(200)]
    for _ in range(2):
        tables.upsert(second, path, ("id",), merge, buckets=8)
        assert rows(spark, path) == [(i, 1 if i < 150 else 2) for i in range(260)]
    tables.upsert(spark.createDataFrame([(3, 9)], SCHEMA), path, ("id",), merge, buckets=8)
    assert rows(spark, path)[3] == (3, 9) and len(rows(spark, path)) == 260
