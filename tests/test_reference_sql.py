"""Jobs compared with the SQL statements kept beside them, run by DuckDB over the same tables."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from feedlake.jobs import quality, raw
from tests.conftest import data_dir

PAIRS = {
    "feed_status_columns": (raw.feed_status_columns, raw.FEED_STATUS_COLUMNS_SQL),
    "responses_per_feed_status": (raw.responses_per_feed_status, raw.RESPONSES_PER_FEED_STATUS_SQL),
    "newest_responses_preview": (raw.newest_responses_preview, raw.NEWEST_RESPONSES_PREVIEW_SQL),
    "land_responses": (raw.land_responses, raw.LANDED_RESPONSES_SQL),
    "deduplicated_store": (raw.deduplicated_store, raw.DEDUPLICATED_RESPONSES_SQL),
    "requests_without_response": (quality.requests_without_response, quality.REQUESTS_WITHOUT_RESPONSE_SQL),
    "late_responses": (quality.late_responses, quality.LATE_RESPONSES_SQL),
    "repeated_landings": (quality.repeated_landings, quality.REPEATED_LANDINGS_SQL),
    "conflicting_fetches": (quality.conflicting_fetches, quality.CONFLICTING_FETCHES_SQL),
    "dominant_request_keys": (quality.dominant_request_keys, quality.DOMINANT_REQUEST_KEYS_SQL),
    "answer_latency": (quality.answer_latency, quality.ANSWER_LATENCY_SQL),
    "request_checks": (quality.request_checks, quality.REQUEST_CHECKS_SQL),
    "error_classes": (quality.error_classes, quality.ERROR_CLASSES_SQL),
    "key_lifetimes": (quality.key_lifetimes, quality.KEY_LIFETIMES_SQL),
}


def norm(v):
    if isinstance(v, (float, Decimal)):
        return round(float(v), 9)
    return v


@pytest.fixture(scope="module", params=("sf0.01", "odd"))
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, folder, name):
    job, sql = PAIRS[name]
    con = duckdb.connect()
    for table in ("responses", "requests", "replies", "feed_specs"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    rel = con.sql(sql)
    expected = Counter(tuple(norm(v) for v in row) for row in rel.fetchall())
    df = job(spark, folder)
    assert df.columns == rel.columns
    assert Counter(tuple(norm(v) for v in row) for row in df.collect()) == expected
