"""The raw zone: every landed response, unchanged, in Parquet partitioned by feed and run date.

Parquet keeps a body character for character (line breaks, byte-order marks, empty versus null), which
text files do not. Landing appends, so history is kept; snapshots pick the newest good row per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_COLUMNS = ("feed", "request_key", "run_date", "fetched_at", "status", "attempts", "error", "body")
RAW_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
PARTITIONS = ("feed", "run_date")


def land_raw(responses: DataFrame, root: str) -> None:
    """Append responses unchanged under ``root``, partitioned by feed and run date; never replaces.

    Rows are rebalanced by feed and run date: small days are merged into one task and file, and a day
    with many rows is split over several.
    """
    rows = responses.select(*RAW_COLUMNS).hint("rebalance", *PARTITIONS)
    rows.write.mode("append").partitionBy(*PARTITIONS).parquet(root)


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw zone as a table in the responses column order; partition filters prune folders."""
    df = spark.read.schema(RAW_SCHEMA).option("basePath", root).parquet(root)
    return df.select(*RAW_COLUMNS)


def stream_raw(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw zone as a stream of newly landed files."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("basePath", root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(root).select(*RAW_COLUMNS)


def rewrite_raw(df: DataFrame, root: str) -> None:
    """Write a whole raw store at ``root`` (replacing it), partitioned like the raw zone."""
    df.select(*RAW_COLUMNS).write.mode("overwrite").partitionBy(*PARTITIONS).parquet(root)
