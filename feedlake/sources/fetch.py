"""Fetch a table of requests on the executors, with retries and credentials resolved where they run.

Each request row names its endpoint, its query parameters and where its credential goes: in a query
parameter, in a header, or nowhere. The credential itself is never in the table: ``secret_env`` names
an environment variable that is read on the executor at call time. Errors keep only the exception's
class name, because a message may quote a URL that carries a key.

The transport is injected: :class:`HttpTransport` calls the web with a timeout; tests pass stubs. Every
attempt is one call. The result is checkpointed once so that reusing it never calls a vendor again.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.sources.specs import Specs, as_specs

FETCH_SCHEMA = (
    "feed string, request_key string, run_date date, fetched_at timestamp_ntz, "
    "status int, attempts int, error string, body string"
)
HELD_CHARACTERS = 16 << 20  # of bodies that a task holds before it hands them on
REQUEST_COLUMNS = ("feed", "request_key", "run_date", "url", "params", "auth_mode", "auth_name", "secret_env")


@dataclass
class Call:
    """One attempt: where to send it and what to send. ``context`` carries extra request columns."""

    url: str
    params: dict[str, str]
    headers: dict[str, str]
    attempt: int
    context: dict[str, Any] = field(default_factory=dict)


@dataclass
class Answer:
    status: int | None
    body: str | None = None
    error: str | None = None


class Transport(Protocol):
    def __call__(self, call: Call) -> Answer: ...


class HttpTransport:
    """GET over HTTP(S) with a timeout; a failure to connect raises, HTTP errors return their status."""

    def __init__(self, timeout_s: float = 30.0):
        self.timeout_s = timeout_s

    def __call__(self, call: Call) -> Answer:
        query = urllib.parse.urlencode(call.params)
        url = call.url.strip() + (("&" if "?" in call.url else "?") + query if query else "")
        request = urllib.request.Request(url, headers=call.headers, method="GET")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_s) as resp:
                return Answer(resp.status, resp.read().decode("utf-8", errors="replace"))
        except urllib.error.HTTPError as err:
            return Answer(err.code, err.read().decode("utf-8", errors="replace"))


def should_retry(answer: Answer) -> bool:
    """Retry after an exception, a 429 or any 5xx."""
    return answer.status is None or answer.status == 429 or 500 <= answer.status <= 599


def _as_dict(params: Any) -> dict[str, str]:
    if params is None or (isinstance(params, float) and pd.isna(params)):
        return {}
    items = params.items() if isinstance(params, dict) else params
    return {str(k): str(v) for k, v in items}


def place_credential(row: dict[str, Any]) -> tuple[dict[str, str], dict[str, str]]:
    """Query parameters and headers of a request, with its credential read from the environment."""
    params = _as_dict(row.get("params"))
    headers: dict[str, str] = {}
    mode = row.get("auth_mode") or "none"
    env = row.get("secret_env")
    secret = os.environ.get(env) if env else None
    name = row.get("auth_name")
    if secret is not None and name:
        if mode == "query":
            params[name] = secret
        elif mode == "header":
            headers[name] = secret
    return params, headers


def call_with_retries(transport: Transport, row: dict[str, Any], retries: int, delay_s: float = 0.0) -> tuple[Answer, int]:
    """Call until an answer needs no retry or ``1 + retries`` attempts are spent, waiting ``delay_s``
    seconds before each retry."""
    params, headers = place_credential(row)
    context = dict(row)
    attempt = 0
    while True:
        attempt += 1
        call = Call(url=row.get("url") or "", params=dict(params), headers=dict(headers), attempt=attempt, context=context)
        try:
            answer = transport(call)
        except Exception as exc:  # the class name only: messages may hold credentials
            answer = Answer(None, None, type(exc).__name__)
        if not should_retry(answer) or attempt >= 1 + max(0, retries):
            if answer.status is None:
                answer = Answer(None, None, answer.error or "Exception")
            else:
                answer = Answer(answer.status, answer.body, None)
            return answer, attempt
        if delay_s > 0:
            time.sleep(delay_s)


def _fetch_partitions(
    transport: Transport,
    retries_by_feed: dict[str, int],
    default_retries: int,
    fetched_at: dt.datetime,
    carry: tuple[str, ...],
    delay_s: float,
):
    columns = ["feed", "request_key", "run_date", "fetched_at", "status", "attempts", "error", "body", *carry]

    def frame_of(rows: list[dict[str, Any]]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"status": "Int32", "attempts": "Int32"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out, held = [], 0
            for row in pdf.to_dict("records"):
                if held >= HELD_CHARACTERS:
                    yield frame_of(out)
                    out, held = [], 0
                retries = retries_by_feed.get(row.get("feed"), default_retries)
                answer, attempts = call_with_retries(transport, row, retries, delay_s)
                out.append(
                    {
                        "feed": row.get("feed"),
                        "request_key": row.get("request_key"),
                        "run_date": row.get("run_date"),
                        "fetched_at": fetched_at,
                        "status": answer.status,
                        "attempts": attempts,
                        "error": answer.error,
                        "body": answer.body,
                        **{c: row.get(c) for c in carry},
                    }
                )
                held += len(answer.body or "")
            yield frame_of(out)

    return run


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Identical request rows once; a map column compares by its sorted entries."""
    cols = requests.columns
    if "params" in cols:
        keyed = requests.withColumn("_params_key", F.array_sort(F.map_entries("params")))
        return keyed.dropDuplicates([c for c in cols if c != "params"] + ["_params_key"]).drop("_params_key")
    return requests.dropDuplicates()


def fetch_feeds(
    requests: DataFrame,
    specs: Specs | DataFrame,
    transport: Transport | None = None,
    fetched_at: dt.datetime | None = None,
    parallelism: int | None = None,
    default_retries: int = 1,
    carry: tuple[str, ...] = (),
    retry_delay_s: float = 0.0,
) -> DataFrame:
    """Fetch every distinct request row on the executors; one response row per request row.

    Retries follow each feed's spec, ``retry_delay_s`` apart (short by default: a long wait would idle
    an executor slot; a scheduler re-running failed requests later is the long-delay retry). ``fetched_at`` is the run's time (now when not given).
    ``parallelism`` spreads the calls over that many tasks, which also caps concurrent calls to the
    vendors; by default there is one task for each of the cluster's cores. ``carry`` names request columns
    copied onto each response row. The result is checkpointed to the session's checkpoint folder, so each
    request is called once per attempt however often the result is used.
    """
    spec_map = as_specs(specs)
    retries = {name: spec.retries for name, spec in spec_map.items()}
    when = fetched_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    todo = distinct_requests(requests)
    spark = requests.sparkSession
    todo = todo.repartition(parallelism or spark.sparkContext.defaultParallelism)
    schema = FETCH_SCHEMA + "".join(f", {c} {requests.schema[c].dataType.simpleString()}" for c in carry)
    fn = _fetch_partitions(transport or HttpTransport(), retries, default_retries, when, tuple(carry), retry_delay_s)
    fetched = todo.mapInPandas(fn, schema)
    return fetched.checkpoint(eager=True)
