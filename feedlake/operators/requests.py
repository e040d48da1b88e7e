"""Checks of request rows against their feed's spec."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.sources.specs import Specs, as_specs


def validate_requests(requests: DataFrame, specs: Specs | DataFrame) -> DataFrame:
    """One row per distinct request row with ``copies`` and a verdict, first match wins:

    ``unknown_feed`` (no spec), ``auth_mismatch`` (auth mode, name or secret variable differ from the
    spec; header names ignore case; two nulls agree), ``bad_url`` (null, or white space at either end),
    ``ok``. The map of parameters takes part in "distinct" through its sorted entries.
    """
    spec_map = as_specs(specs)
    cols = ["feed", "request_key", "run_date", "url", "auth_mode", "auth_name", "secret_env"]
    params = F.array_sort(F.map_entries("params")) if "params" in requests.columns else F.lit(None)
    grouped = requests.groupBy(*cols, params.alias("_params")).agg(F.count(F.lit(1)).alias("copies"))

    known = F.col("feed").isin(list(spec_map)) if spec_map else F.lit(False)
    mismatch = None
    for spec in spec_map.values():
        mode, name, env = F.lit(spec.auth_mode), F.lit(spec.auth_name).cast("string"), F.lit(spec.secret_env).cast("string")
        header = F.col("auth_mode") == F.lit("header")
        same_name = F.when(
            header & F.col("auth_name").isNotNull() & name.isNotNull(), F.lower(F.col("auth_name")) == F.lower(name)
        ).otherwise(F.col("auth_name").eqNullSafe(name))
        bad = ~F.col("auth_mode").eqNullSafe(mode) | ~same_name | ~F.col("secret_env").eqNullSafe(env)
        cond = F.col("feed") == F.lit(spec.feed)
        mismatch = F.when(cond, bad) if mismatch is None else mismatch.when(cond, bad)
    mismatch = mismatch.otherwise(F.lit(False)) if mismatch is not None else F.lit(False)
    bad_url = F.col("url").isNull() | F.col("url").rlike(r"^\s|\s$")
    verdict = (
        F.when(~known, F.lit("unknown_feed")).when(mismatch, F.lit("auth_mismatch")).when(bad_url, F.lit("bad_url")).otherwise(F.lit("ok"))
    )
    return grouped.select("feed", "request_key", "run_date", "url", "auth_mode", "auth_name", "copies", verdict.alias("verdict"))
