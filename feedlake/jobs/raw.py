"""Jobs over the raw zone itself: projection, counts, verdicts, snapshots, landing and rewrites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.jobs import read_table
from feedlake.operators import payloads, quality, tables
from feedlake.plans.request_plan import plan_requests, store_plan
from feedlake.sinks import raw_zone
from feedlake.sources.specs import load_specs
from feedlake.storage import work_dir


def _raw(spark: SparkSession, tables_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, "responses", spread=spread)


def _specs(spark: SparkSession, tables_dir: str):
    return load_specs(read_table(spark, tables_dir, "feed_specs"))


def feed_status_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed and status of every landed response."""
    return tables.project(_raw(spark, tables_dir), "feed", "status")


def responses_per_feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses per feed and HTTP status, null status its own group."""
    return tables.group_count(_raw(spark, tables_dir), "feed", "status", out="count")


def newest_responses_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 newest landings, in a repeatable order."""
    raw = _raw(spark, tables_dir).select("feed", "request_key", "fetched_at", "status")
    order = [F.desc("fetched_at"), F.asc("feed"), F.asc("request_key"), F.asc_nulls_first("status")]
    return tables.preview(raw, 20, order)


def response_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response with its verdict."""
    out = payloads.classify_payloads(_raw(spark, tables_dir, spread=True), _specs(spark, tables_dir))
    return out.select("feed", "request_key", "run_date", "fetched_at", "status", "verdict")


def current_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest ok response per request: last good write wins."""
    return payloads.latest_snapshot(_raw(spark, tables_dir, spread=True), _specs(spark, tables_dir))


def land_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the responses table to a fresh raw store and read the whole store back."""
    root = work_dir(spark, "raw-zone")
    raw_zone.land_raw(_raw(spark, tables_dir), root)
    return raw_zone.read_raw(spark, root)


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the raw zone into a clean table and a quarantine; returns the quarantine as written."""
    root = work_dir(spark, "quarantine")
    _, bad = payloads.split_by_verdict(_raw(spark, tables_dir, spread=True), _specs(spark, tables_dir), root)
    return bad


def deduplicated_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw zone rewritten without repeated identical rows, read back from the written store."""
    root = work_dir(spark, "raw-deduplicated")
    raw_zone.rewrite_raw(quality.dedupe(_raw(spark, tables_dir)), root)
    return raw_zone.read_raw(spark, root)


# SQL (DuckDB dialect, tables as views under their names) stating what some jobs return.
FEED_STATUS_COLUMNS_SQL = "SELECT feed, status FROM responses"

RESPONSES_PER_FEED_STATUS_SQL = "SELECT feed, status, COUNT(*) AS count FROM responses GROUP BY feed, status"

NEWEST_RESPONSES_PREVIEW_SQL = """
SELECT feed, request_key, fetched_at, status FROM responses
ORDER BY fetched_at DESC, feed ASC, request_key ASC, status ASC NULLS FIRST
LIMIT 20
"""

LANDED_RESPONSES_SQL = "SELECT feed, request_key, run_date, fetched_at, status, attempts, error, body FROM responses"

DEDUPLICATED_RESPONSES_SQL = "SELECT DISTINCT feed, request_key, run_date, fetched_at, status, attempts, error, body FROM responses"


def planned_requests(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2024, 3, 31), table: str | None = None) -> DataFrame:
    """The requests due on ``day``, stored in ``table`` in place of an earlier plan for that day."""
    table = table or work_dir(spark, "request-plan")
    plan = plan_requests(read_table(spark, tables_dir, "feed_specs"), read_table(spark, tables_dir, "requests"), day)
    store_plan(plan, table)
    return spark.read.schema(plan.schema).parquet(table).where(F.col("run_date") == F.lit(day)).select(*plan.columns)
