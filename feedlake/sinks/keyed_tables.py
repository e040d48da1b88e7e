"""Keyed upserts into Parquet tables, standing in for MERGE (used by streaming batches and daily runs).

A table is dealt into hash buckets of its key. A batch merges the buckets it touches, by a caller-given
rule, into a new folder and then records in the table's log that these buckets now lie there. Readers follow
the log, so a batch takes effect as a whole when its log entry is written: one that stops before that leaves
the table as it was, and its repetition finds every earlier row. Replaying a batch gives the same table.

Folders that no longer hold a current bucket are left for the storage's own retention to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"
VERSION = "_version"
LOG_SCHEMA = f"turn bigint, {BUCKET} int, {VERSION} string"


def _log(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """``(turns so far, each bucket's current version)``; the log has one row per bucket and turn."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return 0, {}
        raise
    rows = log.groupBy(BUCKET).agg(F.max(F.struct("turn", VERSION)).alias("last")).collect()
    return max((r.last.turn for r in rows), default=0), {r[BUCKET]: r.last[VERSION] for r in rows}


def read_table(spark: SparkSession, path: str, only: Sequence[int] | None = None) -> DataFrame | None:
    """The table's current rows with their bucket, of the buckets ``only`` if given; None before the first batch."""
    current = {b: v for b, v in _log(spark, path)[1].items() if only is None or b in only}
    if not current:
        return None
    rows = spark.read.option("basePath", f"{path}/rows").parquet(*(f"{path}/rows/{VERSION}={v}" for v in sorted(set(current.values()))))
    live = [f"{v}/{b}" for b, v in current.items()]
    return rows.where(F.concat_ws("/", VERSION, BUCKET).isin(live)).drop(VERSION)


def _record(spark: SparkSession, path: str, turn: int, buckets: Sequence[int], version: str) -> None:
    spark.createDataFrame([(turn, b, version) for b in buckets], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/log")


def upsert(batch: DataFrame, path: str, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame], buckets: int = 64) -> None:
    """Merge ``batch`` into the table at ``path``; ``merge`` reduces the union to one row per key.

    The batch is persisted while it is merged, since it is read more than once and a micro-batch
    DataFrame would otherwise be recomputed from the stream for every action.
    """
    spark = batch.sparkSession
    staged = batch.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).persist()
    try:
        touched = [r[0] for r in staged.select(BUCKET).distinct().collect()]
        if not touched:
            return
        current = read_table(spark, path, touched)
        combined = staged if current is None else current.select(*staged.columns).unionByName(staged)
        version = f"v{uuid.uuid4().hex}"
        merge(combined).write.partitionBy(BUCKET).parquet(f"{path}/rows/{VERSION}={version}")
        _record(spark, path, _log(spark, path)[0] + 1, touched, version)
    finally:
        staged.unpersist()


def read_upserted(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table without its bucket column (empty with ``schema`` when nothing was written yet)."""
    table = read_table(spark, path)
    if table is None:
        return spark.createDataFrame([], schema)
    return table.drop(BUCKET)
