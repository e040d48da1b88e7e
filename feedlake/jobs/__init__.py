"""Ready-to-run jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet file or folder per table (``responses``, ``requests``, ``replies``,
``feed_specs``). The jobs are what a scheduler calls; the operators they compose live in
:mod:`feedlake.operators`, :mod:`feedlake.plans` and :mod:`feedlake.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """One table of ``tables_dir`` by name.

    With ``spread``, an input that scans as fewer partitions than the cluster has cores (one small file
    holding one row group) is dealt round-robin over all cores and checkpointed, so CPU-heavy work
    such as parsing bodies runs in parallel; the checkpoint also keeps filters on parsed values from
    being pushed back below the spread (without a checkpoint folder the rows are only dealt out). A
    large input already scans as many partitions and is read as it is, with its filters pushed to the
    scan.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
            if spark.sparkContext.getCheckpointDir():
                df = df.checkpoint(eager=True)
    return df


def replaced(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to ``path`` in place of what a previous run left there, and reads it back. A job given no
    path of its own writes to a new scratch folder on each call."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
