"""Data-quality jobs over the raw zone, the request table and the recorded vendor answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.jobs import read_table
from feedlake.operators import quality
from feedlake.operators.requests import validate_requests
from feedlake.sources.specs import load_specs
from feedlake.storage import work_dir


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses", spread=True)


def _specs(spark: SparkSession, tables_dir: str):
    return load_specs(read_table(spark, tables_dir, "feed_specs"))


def verdicts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of landed responses per feed and verdict."""
    return quality.verdict_summary_daily(_parsed(spark, tables_dir), _specs(spark, tables_dir))


def fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests planned against responses landed, good, retried, missing and late, per feed and day."""
    return quality.fetch_health_daily(_t(spark, tables_dir, "requests"), _parsed(spark, tables_dir), _specs(spark, tables_dir))


def requests_without_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with no landed response."""
    return quality.missing_fetches(_t(spark, tables_dir, "requests"), _t(spark, tables_dir, "responses"))


def late_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses fetched after the day they are for."""
    return quality.late_landings(_t(spark, tables_dir, "responses"))


def repeated_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical responses landed more than once."""
    return quality.duplicate_landings(_t(spark, tables_dir, "responses"))


def conflicting_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different answers landed at the very same fetch time."""
    return quality.same_time_conflicts(_t(spark, tables_dir, "responses"))


def stale_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose newest fetch failed while an older good snapshot is in force."""
    return quality.stale_requests(_parsed(spark, tables_dir), _specs(spark, tables_dir))


def failure_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive request days without a good response."""
    return quality.failure_streaks(_t(spark, tables_dir, "requests"), _parsed(spark, tables_dir), _specs(spark, tables_dir))


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good responses and records per feed and day."""
    return quality.records_per_day(_parsed(spark, tables_dir), _specs(spark, tables_dir))


def field_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last appearance of each top-level record field per feed."""
    return quality.schema_drift(_parsed(spark, tables_dir), _specs(spark, tables_dir))


def body_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate body size quantiles of good responses per feed."""
    return quality.body_size_quantiles(_parsed(spark, tables_dir), _specs(spark, tables_dir))


def dominant_request_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request keys holding the most raw rows."""
    return quality.heavy_request_keys(_t(spark, tables_dir, "responses"))


def answer_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor answer latency percentiles per feed and day."""
    return quality.vendor_latency(_t(spark, tables_dir, "replies"))


def error_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transport failures per feed, day and exception class."""
    return quality.vendor_error_classes(_t(spark, tables_dir, "responses"))


def key_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last requested and landed run dates per request key."""
    return quality.request_key_lifetime(_t(spark, tables_dir, "requests"), _t(spark, tables_dir, "responses"))


def request_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct request rows with their copy count and verdict; bad ones also go to a quarantine table."""
    checked = validate_requests(_t(spark, tables_dir, "requests"), _specs(spark, tables_dir))
    checked.where(checked.verdict != "ok").write.mode("overwrite").parquet(work_dir(spark, "request-quarantine"))
    return checked


# SQL (DuckDB dialect, tables as views under their names) stating what some jobs return.
ERROR_CLASSES_SQL = """
WITH d AS (SELECT feed, run_date, COUNT(*) AS responses FROM responses GROUP BY feed, run_date)
SELECT r.feed, r.run_date, COALESCE(r.error, 'unknown') AS error, COUNT(*) AS failures, COUNT(*) / ANY_VALUE(d.responses) AS share
FROM responses r JOIN d ON r.feed = d.feed AND r.run_date = d.run_date
WHERE r.status IS NULL
GROUP BY r.feed, r.run_date, COALESCE(r.error, 'unknown')
"""

KEY_LIFETIMES_SQL = """
WITH a AS (SELECT feed, request_key, MIN(run_date) AS first_requested, MAX(run_date) AS last_requested,
                  COUNT(DISTINCT run_date) AS days_requested FROM requests GROUP BY feed, request_key),
l AS (SELECT feed, request_key, MIN(run_date) AS first_landed, MAX(run_date) AS last_landed,
             COUNT(DISTINCT run_date) AS days_landed FROM responses GROUP BY feed, request_key)
SELECT COALESCE(a.feed, l.feed) AS feed, COALESCE(a.request_key, l.request_key) AS request_key,
       first_requested, last_requested, COALESCE(days_requested, 0) AS days_requested,
       first_landed, last_landed, COALESCE(days_landed, 0) AS days_landed
FROM a FULL OUTER JOIN l ON a.feed = l.feed AND a.request_key = l.request_key
"""

REQUESTS_WITHOUT_RESPONSE_SQL = """
SELECT DISTINCT r.feed, r.request_key, r.run_date FROM requests r
WHERE NOT EXISTS (
  SELECT 1 FROM responses s
  WHERE s.feed = r.feed AND s.request_key = r.request_key AND s.run_date = r.run_date)
"""

LATE_RESPONSES_SQL = """
SELECT DISTINCT feed, request_key, run_date, fetched_at,
       CAST(date_diff('day', run_date, CAST(fetched_at AS DATE)) AS INTEGER) AS days_late
FROM responses WHERE CAST(fetched_at AS DATE) > run_date
"""

REPEATED_LANDINGS_SQL = """
SELECT feed, request_key, run_date, fetched_at, status, COUNT(*) AS copies FROM responses
GROUP BY feed, request_key, run_date, fetched_at, status, attempts, error, body
HAVING COUNT(*) >= 2
"""

CONFLICTING_FETCHES_SQL = """
SELECT feed, request_key, run_date, fetched_at, COUNT(DISTINCT {'s': status, 'b': body}) AS variants
FROM responses GROUP BY feed, request_key, run_date, fetched_at
HAVING COUNT(DISTINCT {'s': status, 'b': body}) >= 2
"""

DOMINANT_REQUEST_KEYS_SQL = """
WITH per_key AS (SELECT feed, request_key, COUNT(*) AS est_rows FROM responses GROUP BY feed, request_key),
total AS (SELECT COUNT(*) AS t FROM responses)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY est_rows DESC, feed, request_key) AS INTEGER) AS rank,
       feed, request_key, est_rows, est_rows / t AS share
FROM per_key, total
ORDER BY est_rows DESC, feed, request_key
LIMIT 20
"""

ANSWER_LATENCY_SQL = """
WITH a AS (
  SELECT feed, run_date, u.a.status AS status, u.a.latency_ms AS latency_ms
  FROM replies, UNNEST(answers) AS u(a)
), k AS (SELECT * FROM a WHERE status IS NOT NULL AND latency_ms IS NOT NULL)
SELECT feed, run_date, COUNT(*) AS answers,
       list_sort(list(latency_ms))[CAST(ceil(0.5 * COUNT(*)) AS BIGINT)] AS p50_ms,
       list_sort(list(latency_ms))[CAST(ceil(0.95 * COUNT(*)) AS BIGINT)] AS p95_ms,
       MAX(latency_ms) AS max_ms,
       AVG(CASE WHEN status < 200 OR status > 299 THEN 1.0 ELSE 0.0 END) AS error_share
FROM k GROUP BY feed, run_date
"""

REQUEST_CHECKS_SQL = """
WITH g AS (
  SELECT feed, request_key, run_date, url, auth_mode, auth_name, secret_env, COUNT(*) AS copies
  FROM requests GROUP BY feed, request_key, run_date, url, params, auth_mode, auth_name, secret_env
)
SELECT g.feed, g.request_key, g.run_date, g.url, g.auth_mode, g.auth_name, g.copies,
  CASE
    WHEN s.feed IS NULL THEN 'unknown_feed'
    WHEN g.auth_mode IS DISTINCT FROM s.auth_mode
      OR (CASE WHEN g.auth_mode = 'header' AND g.auth_name IS NOT NULL AND s.auth_name IS NOT NULL
               THEN lower(g.auth_name) <> lower(s.auth_name)
               ELSE g.auth_name IS DISTINCT FROM s.auth_name END)
      OR g.secret_env IS DISTINCT FROM s.secret_env THEN 'auth_mismatch'
    WHEN g.url IS NULL OR regexp_matches(g.url, '^\\s|\\s$') THEN 'bad_url'
    ELSE 'ok'
  END AS verdict
FROM g LEFT JOIN feed_specs s ON g.feed = s.feed
"""
