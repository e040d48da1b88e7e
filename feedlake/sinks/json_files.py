"""JSON-lines result folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Microsecond timestamps, as Spark stores them.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def json_overwrite(df: DataFrame, path: str, keep_nulls: bool = False) -> None:
    """Replace the folder at ``path`` with ``df`` as JSON lines.

    Null fields are left out of the lines unless ``keep_nulls``. Timestamps keep microseconds (the
    writer's default keeps milliseconds) and decimals every digit. The target is a folder of part
    files; read it back with an explicit schema, since an empty result keeps no schema of its own.
    """
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", str(not keep_nulls).lower())
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )
