"""A day's request rows, built from the feed specs instead of written by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.sources.specs import Specs, as_specs

SPEC_SCHEMA = "feed string, url string, auth_mode string, auth_name string, secret_env string, poll_minutes int"


def written_params(params: Column) -> Column:
    """Query parameters as text: ``name=value``, sorted by name and joined by ``&``; null for null."""
    pairs = F.transform(F.array_sort(F.map_entries(params)), lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit(""))))
    return F.when(params.isNotNull(), F.array_join(pairs, "&"))


def plan_requests(specs: Specs | DataFrame, requests: DataFrame, day: dt.date) -> DataFrame:
    """The requests due on ``day``: one row per feed, request key and due time.

    A feed's keys are those it had the day before; a feed without any gets one request, named after the
    feed. Each is due at midnight and every ``poll_minutes`` after it. Endpoint and credential place come
    from the spec; the credential itself stays in the environment variable that ``secret_env`` names.
    Parameters carry over from the key's newest earlier day that has some; if that day holds different
    ones, the greatest as text (:func:`written_params`) count.
    """
    rows = [(s.feed, s.base_url, s.auth_mode, s.auth_name, s.secret_env, s.poll_minutes) for s in as_specs(specs).values()]
    feeds = F.broadcast(requests.sparkSession.createDataFrame(rows, SPEC_SCHEMA))
    keys = requests.where(F.col("run_date") == F.date_sub(F.lit(day), 1)).select("feed", "request_key").distinct()
    keys = keys.join(feeds, "feed", "right").select(*feeds.columns, F.coalesce("request_key", "feed").alias("request_key"))
    known = requests.where((F.col("run_date") < F.lit(day)) & F.col("params").isNotNull())
    newest = F.max_by("params", F.struct("run_date", written_params(F.col("params")))).alias("params")
    params = known.groupBy("feed", "request_key").agg(newest)
    midnight = F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    minute = F.explode(F.sequence(F.lit(0), F.lit(24 * 60 - 1), F.col("poll_minutes"))).alias("minute")
    due = keys.join(params, ["feed", "request_key"], "left").select("*", minute)
    return due.select(
        "feed", "request_key", F.lit(day).alias("run_date"), (midnight + F.make_dt_interval(mins="minute")).alias("due_at"), "url", "params", "auth_mode", "auth_name", "secret_env"
    )


def store_plan(plan: DataFrame, table: str) -> None:
    """Add a day's plan to ``table``, in place of an earlier plan for that day; other days stay."""
    plan.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(table)
