"""Reports over fetch results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def retry_outcomes(fetched: DataFrame) -> DataFrame:
    """Requests per feed that succeed at once, only after a retry, fail on credentials, or fail."""
    success = (F.col("status") >= 200) & (F.col("status") <= 299)
    outcome = (
        F.when(success & (F.col("attempts") <= 1), F.lit("first_try"))
        .when(success, F.lit("after_retry"))
        .when(F.col("status") == 401, F.lit("auth_failed"))
        .otherwise(F.lit("failed"))
    )
    return fetched.groupBy("feed", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
