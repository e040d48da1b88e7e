"""Feeds as a Spark data source: ``spark.read.format("feeds")`` and ``spark.readStream.format("feeds")``.

The source is registered with the requests it polls (rows of a day's request plan) and their specs. A batch
read sends each request once. A stream keeps the time up to which requests are settled as its offset; each
micro-batch sends those that came due since, so a restarted stream goes on where its checkpoint left off.
Rows have the columns of a landed response. A read calls the vendors each time it runs: land its result
once and work from there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from feedlake.sources.fetch import FETCH_SCHEMA, REQUEST_COLUMNS, HttpTransport, Transport, call_with_retries, distinct_requests
from feedlake.sources.specs import Specs, as_specs

MAX_REQUESTS = 100_000  # that one source polls


class Requests(InputPartition):
    def __init__(self, rows: list[dict[str, Any]]):
        self.rows = rows


def _dealt(rows: list[dict[str, Any]], parallelism: int) -> list[Requests]:
    return [Requests(rows[k::parallelism]) for k in range(min(parallelism, len(rows)))] or [Requests([])]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class _Fetching:
    """Sends a partition's requests; shared by the batch and the stream reader."""

    def __init__(self, requests: list[dict[str, Any]], retries: dict[str, int], transport: Transport, options: dict[str, str]):
        self.requests, self.retries, self.transport = requests, retries, transport
        self.parallelism = int(options.get("parallelism", 8))
        self.start = dt.datetime.fromisoformat(options["start"]) if "start" in options else _now()
        self.until = dt.datetime.fromisoformat(options["until"]) if "until" in options else None

    def read(self, partition: Requests) -> Iterator[tuple]:
        for row in partition.rows:
            answer, attempts = call_with_retries(self.transport, row, self.retries.get(row["feed"], 1))
            yield row["feed"], row["request_key"], row["run_date"], self.until or _now(), answer.status, attempts, answer.error, answer.body


class FeedReader(_Fetching, DataSourceReader):
    def partitions(self) -> list[Requests]:
        return _dealt(self.requests, self.parallelism)


class FeedStreamReader(_Fetching, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"settled": self.start.isoformat()}

    def latestOffset(self) -> dict:
        return {"settled": (self.until or _now()).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[Requests]:
        """The requests due after ``start`` and up to ``end``, each for the day it was due."""
        after, upto = dt.datetime.fromisoformat(start["settled"]), dt.datetime.fromisoformat(end["settled"])
        due = []
        for row in self.requests:
            every, clock = dt.timedelta(minutes=row["poll_minutes"]), dt.datetime.combine(after.date(), dt.time())
            while clock <= upto:
                if clock > after:
                    due.append({**row, "run_date": clock.date()})
                following = clock + every
                midnight = dt.datetime.combine(clock.date() + dt.timedelta(days=1), dt.time())
                clock = min(following, midnight)
        return _dealt(due, self.parallelism)

    def commit(self, end: dict) -> None:
        pass


def register_feeds(spark: SparkSession, requests: DataFrame, specs: Specs | DataFrame, transport: Transport | None = None, name: str = "feeds") -> None:
    """Make ``requests`` readable as the data source ``name``.

    Options: ``parallelism`` (tasks, and so concurrent calls), ``start`` (ISO time after which a new stream
    sends what comes due; now by default) and ``until`` (ISO time at which a read takes place; now by default).
    Identical request rows are sent once. The requests travel with the source, so there may be ``MAX_REQUESTS``
    at most; :func:`feedlake.sources.fetch.fetch_feeds` takes any number.
    """
    spec_map = as_specs(specs)
    wanted = distinct_requests(requests.select(*REQUEST_COLUMNS))
    rows = [r.asDict() for r in wanted.limit(MAX_REQUESTS + 1).collect()]
    if len(rows) > MAX_REQUESTS:
        raise ValueError(f"more than {MAX_REQUESTS} requests; fetch them as a table instead")
    for row in rows:
        row["poll_minutes"] = spec_map[row["feed"]].poll_minutes if row["feed"] in spec_map else 24 * 60
    retries, send = {f: s.retries for f, s in spec_map.items()}, transport or HttpTransport()

    class Feeds(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return FETCH_SCHEMA

        def reader(self, schema) -> FeedReader:
            return FeedReader(rows, retries, send, self.options)

        def streamReader(self, schema) -> FeedStreamReader:
            return FeedStreamReader(rows, retries, send, self.options)

    spark.dataSource.register(Feeds)
