"""The transform script: read landed JSON, keep two columns, count rows per value of the first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlake.operators.tables import group_count, project
from feedlake.sinks.json_files import json_overwrite
from feedlake.sources.json_files import json_scan
from feedlake.storage import default_file_system, overlaps


def count_job(
    spark: SparkSession,
    src: str,
    dst: str,
    cols: Sequence[str],
    key: str,
    schema: T.StructType | str | None = None,
    out: str = "count",
) -> DataFrame:
    """Read JSON at ``src``, keep ``cols``, count rows per ``key``, overwrite ``dst`` and read it back.

    ``schema`` is inferred when not given. An unknown column fails before anything is written. A
    ``dst`` that equals, contains or lies inside ``src`` is refused, since overwriting it would destroy
    the input. Only the key column is scanned: the second column is checked to exist, then pruned.
    """
    if key not in cols:
        raise ValueError(f"key {key!r} must be one of the kept columns {list(cols)!r}")
    if overlaps(src, dst, default_file_system(spark)):
        raise ValueError(f"output folder {dst!r} overlaps input folder {src!r}")
    data = json_scan(spark, src, schema=schema)
    result = group_count(project(data, *cols), key, out=out)
    json_overwrite(result, dst)
    read_schema = T.StructType([T.StructField(key, result.schema[key].dataType), T.StructField(out, T.LongType())])
    return json_scan(spark, dst, schema=read_schema)
