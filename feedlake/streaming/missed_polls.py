"""Alerts for requests without a good response by the end of their day, raised while responses land."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

ALERTS = "feed string, request_key string, run_date date, failed bigint"
DAY_MS = 24 * 60 * 60 * 1000
STORE = "spark.sql.streaming.stateStore.providerClass"


def missed_poll_processor() -> StatefulProcessor:
    """The state of one request and day. A class made in a function travels with the query, which the process
    that sets up state needs: it doesn't load packages shipped to the executors."""

    class MissedPoll(StatefulProcessor):
        """One request and day: whether it was asked for, and what landed in time. A timer at the end of the day
        raises the alert, if there is one to raise, and forgets the request."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.landed = handle.getValueState("landed", "asked boolean, good boolean, failed bigint")

        def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
            asked, good, failed = self.landed.get() if self.landed.exists() else (False, False, 0)
            in_time = False
            for row in rows:
                in_time |= row.asked or row.in_time
                asked |= row.asked
                good |= row.in_time and row.good
                failed += row.in_time and not row.good
                deadline = row.deadline_ms
            if in_time:
                if not self.landed.exists():
                    self.handle.registerTimer(deadline)
                self.landed.update((asked, good, failed))
            return iter(())

        def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
            asked, good, failed = self.landed.get()
            self.landed.clear()
            if asked and not good:
                yield Row(feed=key[0], request_key=key[1], run_date=key[2], failed=failed)

        def close(self) -> None:
            pass

    return MissedPoll()


def _instant(clock: Column) -> Column:
    """A wall-clock time as the instant at which clocks in UTC show it."""
    return F.to_utc_timestamp(clock.cast("timestamp"), F.current_timezone())


def missed_polls(requests: DataFrame, landings: DataFrame) -> DataFrame:
    """``(feed, request_key, run_date, deadline, failed)`` for each request that missed its day.

    Both inputs are streams; ``landings`` come in the order of ``arrived_at``, which is the stream's clock. A
    request is due at midnight after its ``run_date``. Landings count that were fetched on that day and arrived
    before then; one with a status of 200 to 299 settles the request, the others are its ``failed`` ones.
    """
    day = F.to_date("fetched_at")
    arrived = _instant(F.col("arrived_at"))
    # Half a millisecond on: the watermark has whole milliseconds, so rows that arrive together aren't late.
    clock = F.timestamp_millis(F.unix_millis(arrived)) + F.expr("interval 500 microseconds")
    good = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    in_time = F.to_date("arrived_at") <= day
    landed = landings.select("feed", "request_key", day.alias("run_date"), F.lit(False).alias("asked"), good.alias("good"), in_time.alias("in_time"), clock.alias("clock"))
    asked = requests.select("feed", "request_key", "run_date", F.lit(True).alias("asked"), F.lit(False).alias("good"), F.lit(False).alias("in_time"), F.lit(None).cast("timestamp").alias("clock"))
    both = asked.unionByName(landed).withColumn("deadline_ms", (F.unix_date("run_date").cast("bigint") + 1) * DAY_MS).withWatermark("clock", "0 seconds")
    alerts = both.groupBy("feed", "request_key", "run_date").transformWithState(missed_poll_processor(), ALERTS, "Append", "EventTime")
    return alerts.select("feed", "request_key", "run_date", F.date_add("run_date", 1).cast("timestamp_ntz").alias("deadline"), "failed")


def missed_poll_alerts(requests: DataFrame, landings: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each alert of :func:`missed_polls` to ``table``, once, also across restarts.

    Timers need the RocksDB state store, which the query is started with.
    """
    spark = requests.sparkSession
    previous = spark.conf.get(STORE)
    spark.conf.set(STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        writer = missed_polls(requests, landings).writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
        query = (writer.trigger(availableNow=True) if once else writer).start()
        if once:
            query.awaitTermination()
        return query
    finally:
        spark.conf.set(STORE, previous)
