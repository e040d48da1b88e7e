"""Data-quality reports over the raw zone and the request table.

All of them are aggregates keyed by request or by feed and day; Spark combines partially on the map
side, so the hot request key that is polled all day never lands in a single task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.payloads import OK, VERDICTS, ok_records, payload_columns
from feedlake.sources.specs import Specs, as_specs

REQUEST_KEY = ("feed", "request_key", "run_date")


def body_digest(body: str = "body") -> Column:
    """A 256-bit digest standing in for a body in grouping keys, so shuffles move 32 bytes, not the text."""
    return F.sha2(F.col(body), 256)


def verdict_summary_daily(responses: DataFrame, specs: Specs | DataFrame) -> DataFrame:
    """Responses per feed, run date and verdict; absent combinations are absent, not zero."""
    verdict, _ = payload_columns(as_specs(specs))
    return responses.groupBy("feed", "run_date", verdict.alias("verdict")).agg(F.count(F.lit(1)).alias("n"))


def fetch_health_daily(requests: DataFrame, responses: DataFrame, specs: Specs | DataFrame) -> DataFrame:
    """Per feed and run date: requests planned, landed, good, retried, missing and late.

    Responses are first reduced to one row per request (has an ok row, retried rows, all late); that
    row joins the distinct requests on the full request key, and one aggregate gives every count.
    """
    verdict, _ = payload_columns(as_specs(specs))
    planned = requests.select(*REQUEST_KEY).distinct().withColumn("_planned", F.lit(True))
    landed = responses.groupBy(*REQUEST_KEY).agg(
        F.max((verdict == F.lit(OK)).cast("int")).alias("_good"),
        F.sum((F.col("attempts") > 1).cast("int")).alias("_retried"),
        F.min((F.to_date("fetched_at") > F.col("run_date")).cast("int")).alias("_late"),
    ).withColumn("_landed", F.lit(True))
    both = planned.join(landed, list(REQUEST_KEY), "full_outer")
    return both.groupBy("feed", "run_date").agg(
        F.count("_planned").cast("bigint").alias("requested"),
        F.count("_landed").cast("bigint").alias("landed"),
        F.coalesce(F.sum("_good"), F.lit(0)).cast("bigint").alias("good"),
        F.coalesce(F.sum("_retried"), F.lit(0)).cast("bigint").alias("retried"),
        F.count(F.when(F.col("_planned") & F.col("_landed").isNull(), 1)).cast("bigint").alias("missing"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("bigint").alias("late"),
    )


def missing_fetches(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct requests with no landed response at all (anti join on the full request key)."""
    landed = responses.select(*REQUEST_KEY)
    return requests.select(*REQUEST_KEY).join(landed, list(REQUEST_KEY), "left_anti").distinct()


def late_landings(responses: DataFrame) -> DataFrame:
    """Distinct fetches whose calendar day is after the day they are for, with the delay in days."""
    days = F.datediff(F.to_date("fetched_at"), F.col("run_date"))
    return (
        responses.where(F.to_date("fetched_at") > F.col("run_date"))
        .select("feed", "request_key", "run_date", "fetched_at", days.cast("int").alias("days_late"))
        .distinct()
    )


def duplicate_landings(responses: DataFrame) -> DataFrame:
    """Groups of identical response rows landed at least twice, with their size."""
    keys = ["feed", "request_key", "run_date", "fetched_at", "status", "attempts", "error"]
    grouped = responses.groupBy(*keys, body_digest().alias("_body"), F.length("body").alias("_len"))
    return (
        grouped.agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("feed", "request_key", "run_date", "fetched_at", "status", "copies")
    )


def dedupe(responses: DataFrame) -> DataFrame:
    """One row per distinct response row; rows differing in any column, even the body alone, stay."""
    return responses.distinct()


def same_time_conflicts(responses: DataFrame) -> DataFrame:
    """Fetch times of a request holding two or more different (status, body) answers."""
    answer = F.struct(F.col("status"), body_digest().alias("b"), F.length("body").alias("n"))
    return (
        responses.groupBy("feed", "request_key", "run_date", "fetched_at")
        .agg(F.count_distinct(answer).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def _verdict_rank(verdict: Column) -> Column:
    expr = None
    for i, name in enumerate(VERDICTS):
        expr = F.when(verdict == F.lit(name), F.lit(i)) if expr is None else expr.when(verdict == F.lit(name), F.lit(i))
    return expr


def stale_requests(responses: DataFrame, specs: Specs | DataFrame) -> DataFrame:
    """Requests whose newest fetch failed while an older ok snapshot stays in force.

    One aggregate per request: the newest fetch time with the most severe verdict found at it, and the
    newest ok fetch time.
    """
    verdict, _ = payload_columns(as_specs(specs))
    staged = responses.select("feed", "request_key", "fetched_at", verdict.alias("verdict"))
    rank = _verdict_rank(F.col("verdict"))
    agg = staged.groupBy("feed", "request_key").agg(
        F.max(F.struct(F.col("fetched_at"), (-rank).alias("r"))).alias("_last"),
        F.max(F.when(F.col("verdict") == F.lit(OK), F.col("fetched_at"))).alias("last_ok_at"),
    )
    names = F.array(*[F.lit(v) for v in VERDICTS])
    return agg.where(F.col("last_ok_at").isNotNull() & (F.col("last_ok_at") < F.col("_last.fetched_at"))).select(
        "feed",
        "request_key",
        "last_ok_at",
        F.col("_last.fetched_at").alias("last_try_at"),
        F.element_at(names, (-F.col("_last.r") + 1).cast("int")).alias("last_verdict"),
        F.datediff(F.to_date(F.col("_last.fetched_at")), F.to_date("last_ok_at")).cast("int").alias("stale_days"),
    )


def failure_streaks(requests: DataFrame, responses: DataFrame, specs: Specs | DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of consecutive request days (in the request table) without any ok response.

    Gaps and islands: within a request key, the position among all request days minus the position
    among failed days is constant along a run of failures. A key has one request row per day, so each
    window partition is small.
    """
    verdict, _ = payload_columns(as_specs(specs))
    good = responses.where(verdict == F.lit(OK)).select(*REQUEST_KEY).distinct().withColumn("_ok", F.lit(True))
    days = requests.select(*REQUEST_KEY).distinct().join(good, list(REQUEST_KEY), "left")
    key = Window.partitionBy("feed", "request_key").orderBy("run_date")
    numbered = days.withColumn("_all", F.row_number().over(key))
    failed = numbered.where(F.col("_ok").isNull())
    failed = failed.withColumn("_island", F.col("_all") - F.row_number().over(key))
    runs = failed.groupBy("feed", "request_key", "_island").agg(
        F.min("run_date").alias("first_day"), F.max("run_date").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days")
    )
    return runs.where(F.col("days") >= min_days).select("feed", "request_key", "first_day", "last_day", "days")


def records_per_day(responses: DataFrame, specs: Specs | DataFrame) -> DataFrame:
    """Per feed and run date: ok rows, records in them, the most in one row and rows with none."""
    verdict, records = payload_columns(as_specs(specs))
    staged = responses.select("feed", "run_date", F.when(verdict == F.lit(OK), F.size(records)).alias("_n"))
    return (
        staged.where(F.col("_n").isNotNull())
        .groupBy("feed", "run_date")
        .agg(
            F.count(F.lit(1)).alias("ok_rows"),
            F.sum("_n").cast("bigint").alias("records"),
            F.max("_n").cast("bigint").alias("max_records"),
            F.count(F.when(F.col("_n") == 0, 1)).alias("empty_rows"),
        )
    )


def schema_drift(responses: DataFrame, specs: Specs | DataFrame) -> DataFrame:
    """When each top-level record field first and last appears per feed, and in what share of records.

    Each record contributes its keys plus one null marker, so a single aggregate yields both the
    per-field counts and the feed's record total.
    """
    recs = ok_records(responses, specs, keep=("feed", "run_date"))
    keys = F.map_keys(F.try_variant_get(F.col("rec"), "$", "map<string,variant>"))
    marked = recs.select(
        "feed", "run_date", F.explode(F.concat(F.coalesce(keys, F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))).alias("field")
    )
    per_field = marked.groupBy("feed", "field").agg(
        F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen"), F.count(F.lit(1)).alias("records")
    )
    feed = Window.partitionBy("feed")
    total = F.max(F.when(F.col("field").isNull(), F.col("records"))).over(feed)
    return (
        per_field.withColumn("share", F.col("records") / total)
        .where(F.col("field").isNotNull())
        .select("feed", "field", "first_seen", "last_seen", "records", "share")
    )


def body_size_quantiles(responses: DataFrame, specs: Specs | DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per feed: ok rows, approximate p50/p90/p99 and exact maximum of body length in characters.

    ``percentile_approx`` keeps a bounded sketch per feed (rank error at most n / accuracy), so a feed
    of any size costs the same memory.
    """
    good = responses.where(payload_columns(as_specs(specs))[0] == F.lit(OK)).select("feed", F.length("body").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    agg = good.groupBy("feed").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("len").cast("bigint").alias("max_len"))
    return agg.select(
        "feed",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
        "max_len",
    )


def heavy_request_keys(responses: DataFrame, top: int = 20) -> DataFrame:
    """The request keys holding the most raw rows, with their counts and shares.

    Counts are exact: a grouped count combines on the map side, and the top rows are kept by a
    bounded top-k rather than a full sort.
    """
    per_key = responses.groupBy("feed", "request_key").agg(F.count(F.lit(1)).alias("est_rows"))
    total = responses.agg(F.count(F.lit(1))).scalar()
    best = per_key.orderBy(F.desc("est_rows"), "feed", "request_key").limit(top)
    w = Window.orderBy(F.desc("est_rows"), "feed", "request_key")
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "feed", "request_key", "est_rows", (F.col("est_rows") / total).alias("share")
    )


def nearest_rank(df: DataFrame, group: Sequence[str], value: str, percentiles: dict[str, str]) -> DataFrame:
    """Exact nearest-rank percentiles per group: the ceil(p * n)-th smallest ``value``.

    Values are first counted per group and value (combined on the map side), then a running count in
    value order finds each rank; the window sorts and spills, so a group holding most rows costs disk,
    not one task's memory. ``percentiles`` maps output names to p as decimal text ("0.95"), which keeps
    p * n exact.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    staged = counts.withColumn("_cum", F.sum("_c").over(ordered)).withColumn("_n", F.sum("_c").over(Window.partitionBy(*group)))
    picks = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.lit(p).cast("decimal(10,8)") * F.col("_n")), F.col(value))).alias(name)
        for name, p in percentiles.items()
    ]
    return staged.groupBy(*group).agg(*picks)


def vendor_latency(replies: DataFrame) -> DataFrame:
    """Per feed and run date: answers, nearest-rank p50/p95 latency (see :func:`nearest_rank`), maximum
    and error share."""
    answers = replies.select("feed", "run_date", F.explode("answers").alias("a")).select(
        "feed", "run_date", F.col("a.status").alias("status"), F.col("a.latency_ms").alias("latency_ms")
    )
    answers = answers.where(F.col("status").isNotNull() & F.col("latency_ms").isNotNull())
    totals = answers.groupBy("feed", "run_date").agg(
        F.count(F.lit(1)).alias("answers"),
        F.max("latency_ms").cast("int").alias("max_ms"),
        F.avg(((F.col("status") < 200) | (F.col("status") > 299)).cast("double")).alias("error_share"),
    )
    ranks = nearest_rank(answers, ("feed", "run_date"), "latency_ms", {"p50_ms": "0.5", "p95_ms": "0.95"})
    out = totals.join(ranks, ["feed", "run_date"])
    return out.select("feed", "run_date", "answers", F.col("p50_ms").cast("int"), F.col("p95_ms").cast("int"), "max_ms", "error_share")


def vendor_error_classes(responses: DataFrame) -> DataFrame:
    """Per feed and run date, transport failures (no HTTP answer) by exception class, with their share of
    that day's responses, to tell timeouts from refused connections or TLS failures."""
    day = Window.partitionBy("feed", "run_date")
    per_day = responses.groupBy("feed", "run_date", F.when(F.col("status").isNull(), F.coalesce("error", F.lit("unknown"))).alias("error")).agg(
        F.count(F.lit(1)).alias("n")
    )
    with_total = per_day.withColumn("responses", F.sum("n").over(day))
    return with_total.where(F.col("error").isNotNull()).select(
        "feed", "run_date", "error", F.col("n").alias("failures"), (F.col("n") / F.col("responses")).alias("share")
    )


def request_key_lifetime(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per request key: first and last run date requested and landed, and the number of each, to spot
    keys that start late, stop early or keep landing after they stop being requested."""
    asked = requests.groupBy("feed", "request_key").agg(
        F.min("run_date").alias("first_requested"), F.max("run_date").alias("last_requested"), F.count_distinct("run_date").alias("days_requested")
    )
    landed = responses.groupBy("feed", "request_key").agg(
        F.min("run_date").alias("first_landed"), F.max("run_date").alias("last_landed"), F.count_distinct("run_date").alias("days_landed")
    )
    both = asked.join(landed, ["feed", "request_key"], "full_outer")
    return both.select(
        "feed", "request_key", "first_requested", "last_requested", F.coalesce("days_requested", F.lit(0)).alias("days_requested"),
        "first_landed", "last_landed", F.coalesce("days_landed", F.lit(0)).alias("days_landed"),
    )
