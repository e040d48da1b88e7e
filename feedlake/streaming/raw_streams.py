"""Streaming jobs over the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions import json as J
from feedlake.operators.payloads import OK, SNAPSHOT_COLS, SNAPSHOT_SCHEMA, explode_records, merge_snapshots, newest, payload_columns
from feedlake.plans.feed_runs import read_feed_results, snapshot_counts, write_feed_results
from feedlake.sinks.raw_zone import stream_raw
from feedlake.sources.specs import Specs, as_specs
from feedlake.sinks import keyed_tables as tables


def _run(writer, checkpoint: str, once: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def incremental_refresh(
    spark: SparkSession,
    raw_root: str,
    specs: Specs | DataFrame,
    results_root: str,
    checkpoint: str,
    once: bool = True,
    snapshot_table: str | None = None,
) -> StreamingQuery:
    """Rebuild the per-feed counts of every feed that received rows in a micro-batch.

    Each batch's ok rows are merged into a current-snapshot table (one row per request, newest wins;
    ``snapshot_table``, by default next to the checkpoint). The counts of the feeds present in the batch
    are then rebuilt from that table, which reflects everything landed so far, and replace those feeds'
    result folders: counts are never accumulated, a replayed batch changes nothing, other feeds are not
    touched, and a batch costs the size of the snapshot table rather than of the whole history.
    """
    spec_map = as_specs(specs)
    verdict, _ = payload_columns(spec_map)
    table = snapshot_table or checkpoint.rstrip("/") + "-snapshots"
    keys = ("feed", "request_key")

    def rebuild(batch: DataFrame, _epoch: int) -> None:
        feeds = [r[0] for r in batch.select("feed").where(F.col("feed").isNotNull()).distinct().collect()]
        if not feeds:
            return
        good = batch.where(verdict == F.lit(OK)).select(*SNAPSHOT_COLS)
        tables.upsert(newest(good, keys, ("fetched_at", "body"), SNAPSHOT_COLS), table, keys, _newest_snapshot)
        snaps = tables.read_upserted(spark, table, SNAPSHOT_SCHEMA).where(F.col("feed").isin(feeds))
        write_feed_results(snapshot_counts(snaps, spec_map), results_root, feeds)

    return _run(stream_raw(spark, raw_root).writeStream.foreachBatch(rebuild), checkpoint, once)


def _newest_snapshot(df: DataFrame) -> DataFrame:
    return merge_snapshots(df, (tables.BUCKET,))


def refreshed_counts(spark: SparkSession, results_root: str) -> DataFrame:
    return read_feed_results(spark, results_root)


def stream_verdict_counts(spark: SparkSession, raw_root: str, specs: Specs | DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running counts of verdicts per feed: a stateful streaming aggregate whose complete result (a
    few rows per feed) replaces ``table`` after every batch."""
    verdict, _ = payload_columns(as_specs(specs))
    counts = stream_raw(spark, raw_root).groupBy("feed", verdict.alias("verdict")).agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, once)


def snapshot_upsert_stream(spark: SparkSession, raw_root: str, specs: Specs | DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep a current-snapshot table: each batch's ok rows are merged by (feed, request_key), newest
    ``fetched_at`` wins with ties to the greatest body, so a late older row never replaces a newer one."""
    spec_map = as_specs(specs)
    verdict, _ = payload_columns(spec_map)
    keys = ("feed", "request_key")

    def merge(batch: DataFrame, _epoch: int) -> None:
        good = batch.where(verdict == F.lit(OK)).select(*SNAPSHOT_COLS)
        best = newest(good, keys, ("fetched_at", "body"), SNAPSHOT_COLS)
        tables.upsert(best, table, keys, _newest_snapshot)

    return _run(stream_raw(spark, raw_root).writeStream.foreachBatch(merge), checkpoint, once)




def hourly_fetches(spark: SparkSession, raw_root: str, specs: Specs | DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Per feed and hour of ``fetched_at``: fetches, ok responses and failed fetches, counting every row
    however late; changed windows are upserted into ``table`` after each batch."""
    verdict, _ = payload_columns(as_specs(specs))
    failed = F.col("status").isNull() | (F.col("status") < 200) | (F.col("status") > 299)
    hourly = (
        stream_raw(spark, raw_root)
        .groupBy("feed", F.window("fetched_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count(F.when(verdict == F.lit(OK), 1)).alias("ok"),
            F.count(F.when(failed, 1)).alias("failed"),
        )
        .select("feed", F.col("w.start").alias("window_start"), "fetches", "ok", "failed")
    )
    keys = ("feed", "window_start")

    def merge(batch: DataFrame, epoch: int) -> None:
        changed = batch.withColumn("_epoch", F.lit(epoch))
        tables.upsert(changed, table, keys, lambda df: newest(df, keys, ("_epoch",), keys + ("fetches", "ok", "failed", "_epoch", tables.BUCKET)))

    return _run(hourly.writeStream.outputMode("update").foreachBatch(merge), checkpoint, once)


def hourly_fetches_closed(spark: SparkSession, raw_root: str, specs: Specs | DataFrame, table: str, checkpoint: str, lateness: str = "2 hours", once: bool = True) -> StreamingQuery:
    """Hourly fetch counts emitted once per window when the watermark (``lateness`` behind the newest
    fetch time seen) passes its end; rows arriving after that are dropped. Appends to ``table``.

    Watermarks need a zoned timestamp, so the wall-clock fetch time is read as UTC for event time and
    window starts are turned back into wall-clock values, whatever the session time zone.
    """
    verdict, _ = payload_columns(as_specs(specs))
    failed = F.col("status").isNull() | (F.col("status") < 200) | (F.col("status") > 299)
    event = F.to_utc_timestamp(F.col("fetched_at").cast("timestamp"), F.current_timezone())
    hourly = (
        stream_raw(spark, raw_root)
        .withColumn("_event", event)
        .withWatermark("_event", lateness)
        .groupBy("feed", F.window("_event", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count(F.when(verdict == F.lit(OK), 1)).alias("ok"),
            F.count(F.when(failed, 1)).alias("failed"),
        )
        .select("feed", F.from_utc_timestamp(F.col("w.start"), F.current_timezone()).cast("timestamp_ntz").alias("window_start"), "fetches", "ok", "failed")
    )
    return _run(hourly.writeStream.outputMode("append").format("parquet").option("path", table), checkpoint, once)


def new_articles_stream(spark: SparkSession, raw_root: str, specs: Specs | DataFrame, table: str, checkpoint: str, feed: str = "news_sentiment", once: bool = True) -> StreamingQuery:
    """Each news article once: its first ok landing (least fetch time, then smallest request key) and
    title there. A streaming minimum per id keeps the seen ids in state; the ids whose first landing
    changed in a batch are upserted, so late earlier landings still win."""
    spec_map = as_specs(specs)
    verdict, records = payload_columns(spec_map)
    stream = stream_raw(spark, raw_root).where(F.col("feed") == F.lit(feed))
    staged = stream.select("request_key", "fetched_at", F.when(verdict == F.lit(OK), records).alias("_records"))
    recs = explode_records(staged, ("request_key", "fetched_at"))
    node = J.get(F.col("rec"), "id")
    rows = recs.select(
        F.when(J.is_json_integer(node), F.try_variant_get(node, "$", "bigint")).alias("id"),
        "fetched_at",
        "request_key",
        J.as_text(F.col("rec"), "title").alias("title"),
    ).where(F.col("id").isNotNull())
    first = rows.groupBy("id").agg(F.min(F.struct("fetched_at", "request_key", "title")).alias("f")).select(
        "id", F.col("f.fetched_at").alias("first_seen"), F.col("f.request_key").alias("request_key"), F.col("f.title").alias("title")
    )

    def merge(batch: DataFrame, _epoch: int) -> None:
        cols = ("id", "first_seen", "request_key", "title")
        tables.upsert(batch, table, ("id",), lambda df: df.groupBy("id").agg(
            F.min(F.struct("first_seen", "request_key", "title", tables.BUCKET)).alias("f")
        ).select("id", *[F.col(f"f.{c}").alias(c) for c in cols[1:]], F.col(f"f.{tables.BUCKET}").alias(tables.BUCKET)))

    return _run(first.writeStream.outputMode("update").foreachBatch(merge), checkpoint, once)
