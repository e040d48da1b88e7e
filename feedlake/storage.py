"""Shared storage locations and path checks.

Jobs that need a scratch table or a streaming checkpoint take it under the folder the cluster names in
``spark.checkpoint.dir``: a shared file system every executor sees, never a machine-local folder.
"""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs keep their tables and checkpoints there")
    return base.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared checkpoint folder, unique to this call."""
    return f"{shared_dir(spark)}/feedlake/{label}-{uuid.uuid4().hex[:12]}"


def default_file_system(spark: SparkSession) -> str:
    """The file system that paths without a scheme lie on."""
    return spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"


def _normalise(path: str, default_fs: str) -> tuple[str, str, str]:
    parsed, default = urlparse(path), urlparse(default_fs)
    if parsed.scheme and len(parsed.scheme) > 1:
        scheme, netloc, p = parsed.scheme.lower(), parsed.netloc, parsed.path or "/"
        if scheme == default.scheme:
            netloc = netloc or default.netloc
    else:
        scheme, netloc, p = default.scheme, default.netloc, posixpath.abspath(path) if default.scheme == "file" else path
    if scheme == "file":
        netloc = ""
    return scheme, netloc, posixpath.normpath(p)


def overlaps(a: str, b: str, default_fs: str = "file:///") -> bool:
    """True when one path equals or contains the other. Paths without a scheme lie on ``default_fs``."""
    sa, na, pa = _normalise(a, default_fs)
    sb, nb, pb = _normalise(b, default_fs)
    if (sa, na) != (sb, nb):
        return False
    return pa == pb or pa.startswith(pb.rstrip("/") + "/") or pb.startswith(pa.rstrip("/") + "/")
