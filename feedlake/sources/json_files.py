"""JSON files from any Hadoop URI, whatever their file suffix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def json_scan(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read JSON into rows: one value per line, a root array giving a row per element.

    Without ``schema`` Spark infers one (integers bigint, fractions double, objects structs). A given
    schema skips the inference pass; a string field then receives the text of any JSON value. Files are
    read whatever their suffix. ``multiline`` reads one indented document per file; on JSON-lines input
    it keeps only the first value, so it is never guessed. Inference reads the whole input once before
    the job runs; a given schema skips it.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path, multiLine=multiline)
