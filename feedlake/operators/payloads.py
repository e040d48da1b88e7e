"""Verdicts, records and snapshots of landed responses.

Every response row gets a verdict, first match wins:

- ``transport_error``: no HTTP answer (status null)
- ``http_error``: status outside 200-299
- ``empty``: body null or only white space
- ``malformed``: body is not exactly one strict JSON value (truncated, HTML, byte-order mark, trailing
  content, a repeated key)
- ``no_records``: nothing usable at the feed's record path (or the feed has no spec)
- ``ok``

Bad payloads are kept and marked; no verdict stops a job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions import json as J
from feedlake.functions.giant_json import cut_bodies
from feedlake.sources.specs import FeedSpec, Specs, as_specs

VERDICTS = ("transport_error", "http_error", "empty", "malformed", "no_records", "ok")
OK = "ok"


def explode_records(staged: DataFrame, keep: Sequence[str], records: str = "_records", pos: str = "pos", record: str = "rec") -> DataFrame:
    """One row per element of the ``records`` array column, with its 0-based position.

    The outer form is used and rows without records dropped afterwards: a plain explode makes Catalyst
    infer a ``size(records) > 0`` filter and push it below the projection, which would parse every
    body a second time.
    """
    out = staged.select(*keep, F.posexplode_outer(records).alias(pos, record))
    return out.where(F.col(pos).isNotNull())


def _line_exprs(body: Column, spec: FeedSpec) -> tuple[Column, Column]:
    """Verdict tail and records for a JSON-lines body: every non-blank line is its own JSON value."""
    lines = F.filter(F.split(body, J.LINE_BREAK_PATTERN), lambda ln: ~J.is_blank(ln))

    def parsed(ln: Column) -> Column:
        value, well_formed = J.strict_json(ln)
        return F.struct(well_formed.alias("w"), J.records_at(value, spec.record_path, spec.require_array).alias("r"))

    items = F.transform(lines, parsed)
    tail = (
        F.when(F.size(lines) == 0, F.lit("empty"))
        .when(F.exists(items, lambda it: ~it["w"]), F.lit("malformed"))
        .when(F.exists(items, lambda it: it["r"].isNull()), F.lit("no_records"))
        .otherwise(F.lit(OK))
    )
    records = F.flatten(F.transform(items, lambda it: it["r"]))
    return tail, records


def payload_columns(specs: Specs, feed: str = "feed", status: str = "status", body: str = "body") -> tuple[Column, Column]:
    """``(verdict, records)`` column expressions for response rows.

    ``records`` is the ``array<variant>`` of records at the feed's record path, null when there are none.
    The body is parsed once whatever the feed; only the path lookup depends on the feed. Both columns
    share that parse when selected in the same projection.
    """
    st, bd, fd = F.col(status), F.col(body), F.col(feed)
    value, well_formed = J.strict_json(bd)
    records = None
    line_tail = None
    for spec in specs.values():
        cond = fd == F.lit(spec.feed)
        if spec.lines:
            tail, recs = _line_exprs(bd, spec)
            line_tail = F.when(cond, tail) if line_tail is None else line_tail.when(cond, tail)
        else:
            recs = J.records_at(value, spec.record_path, spec.require_array)
        records = F.when(cond, recs) if records is None else records.when(cond, recs)
    if records is None:
        records = F.lit(None).cast("array<variant>")
    plain = F.when(~well_formed, F.lit("malformed")).when(records.isNull(), F.lit("no_records")).otherwise(F.lit(OK))
    tail = plain if line_tail is None else line_tail.otherwise(plain)
    verdict = (
        F.when(st.isNull(), F.lit("transport_error"))
        .when((st < 200) | (st > 299), F.lit("http_error"))
        .when(J.is_blank(bd), F.lit("empty"))
        .otherwise(tail)
    )
    return verdict, records


# Bytes of text that a VARIANT holds for certain: it takes up to 128 MiB, and short numbers grow when parsed.
LARGEST_BODY = 32 << 20


def opened(responses: DataFrame, specs: Specs | DataFrame, largest: int = LARGEST_BODY) -> DataFrame:
    """All response rows with ``_verdict`` and ``_records``, bodies of any size included.

    Bodies of more than ``largest`` bytes are cut into records first, which are then parsed one by one. Such a
    body without an array at its record path counts as ``no_records``. JSON-lines bodies are parsed by line anyway.
    """
    spec_map = as_specs(specs)
    verdict, records = payload_columns(spec_map)
    lines = [s.feed for s in spec_map.values() if s.lines]
    giant = F.coalesce((F.octet_length("body") > largest) & F.col("status").between(200, 299) & ~F.coalesce(F.col("feed").isin(lines), F.lit(False)), F.lit(False))
    plain = responses.where(~giant).select("*", verdict.alias("_verdict"), records.alias("_records"))

    paths = {s.feed: s.record_path.split(".")[1:] for s in spec_map.values() if not s.lines}
    schema = T.StructType([*responses.schema.fields, T.StructField("_rest", T.StringType()), T.StructField("_pieces", T.ArrayType(T.StringType()))])
    cut = responses.where(giant).mapInArrow(partial(cut_bodies, paths=paths), schema)

    def parsed(piece: Column) -> Column:
        value, well_formed = J.strict_json(piece)
        return F.when(well_formed, value)

    cut = cut.withColumn("_records", F.transform("_pieces", parsed))
    sound = J.strict_json(F.col("_rest"))[1] & ~F.exists("_records", F.isnull)
    large = F.when(J.is_blank(F.col("body")), "empty").when(F.col("_rest").isNull(), "no_records").when(sound, OK).otherwise("malformed")
    return plain.unionByName(cut.withColumn("_verdict", large).drop("_rest", "_pieces"))


def with_verdict(responses: DataFrame, specs: Specs | DataFrame, name: str = "verdict") -> DataFrame:
    """All response rows, each with its verdict."""
    return opened(responses, specs).drop("_records").withColumnRenamed("_verdict", name)


def classify_payloads(responses: DataFrame, specs: Specs | DataFrame) -> DataFrame:
    """Give every landed response a verdict; rows are kept, never dropped or repaired."""
    return with_verdict(responses, specs)


def ok_responses(responses: DataFrame, specs: Specs | DataFrame) -> DataFrame:
    """Only the responses whose verdict is ok, with their original columns."""
    verdict, _ = payload_columns(as_specs(specs))
    return responses.where(verdict == F.lit(OK))


def ok_records(
    responses: DataFrame,
    specs: Specs | DataFrame,
    keep: Sequence[str] = ("feed", "request_key", "run_date", "fetched_at"),
    record: str = "rec",
    pos: str = "pos",
) -> DataFrame:
    """One row per record of every ok response: ``keep`` columns, ``pos`` (0-based) and the record variant.

    The verdict and the records come from one parse in one projection; the explode happens above it.
    """
    staged = opened(responses, specs).select(*keep, F.when(F.col("_verdict") == OK, F.col("_records")).alias("_records"))
    return explode_records(staged, keep, pos=pos, record=record)


def snapshot_records(
    snapshots: DataFrame,
    specs: Specs | DataFrame,
    keep: Sequence[str] = ("feed", "request_key", "run_date", "fetched_at"),
    record: str = "rec",
    pos: str = "pos",
) -> DataFrame:
    """Records of rows already known to be ok (snapshots), parsing each body once."""
    _, records = payload_columns(as_specs(specs))
    staged = snapshots.select(*keep, records.alias("_records"))
    return explode_records(staged, keep, pos=pos, record=record)


def newest(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per ``keys``, the row with the greatest ``order`` tuple (then the greatest ``cols``).

    Written as an aggregate of a struct maximum rather than a window: partial aggregation on the map
    side collapses a hot key to one row per task before the shuffle, so skewed keys stay cheap.
    """
    rest = [c for c in cols if c not in order and c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in cols if c not in keys])


SNAPSHOT_COLS = ("feed", "request_key", "run_date", "fetched_at", "attempts", "body")

# Shared fetch times up to this many are broadcast to the scan; beyond it a shuffle join marks them.
TIE_BROADCAST_LIMIT = 1_000_000


def with_body_rank(df: DataFrame, name: str = "_tie", time: str = "fetched_at", body: str = "body") -> DataFrame:
    """Add a number that orders bodies among rows sharing the same fetch time (1 for a time held by one row).

    Downstream, "newest, ties to the greatest body" compares ``(fetch time, rank)`` instead of carrying
    whole bodies. Only fetch times are shuffled to find the times held by several rows; those times
    are broadcast back when their count is within ``TIE_BROADCAST_LIMIT`` (a shuffle join otherwise).
    The distinct (time, body) pairs of those rows are sorted over all tasks and numbered in that order, so
    a run that stamps one time on all its responses doesn't end up in one task; the numbers are joined back
    on the pair (null bodies compare equal).
    """
    shared = df.groupBy(time).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(time, F.lit(True).alias("_shared"))
    side = F.broadcast(shared) if shared.count() <= TIE_BROADCAST_LIMIT else shared
    marked = df.join(side, time, "left")
    tied = marked.where(F.col("_shared"))
    pairs = tied.select(F.col(time).alias("_t"), F.col(body).alias("_b")).distinct()
    ranks = pairs.orderBy("_t", "_b").withColumn(name, F.monotonically_increasing_id())
    on = (F.col(time) == F.col("_t")) & F.col(body).eqNullSafe(F.col("_b"))
    ranked = tied.join(ranks, on, "inner").drop("_t", "_b")
    alone = marked.where(F.col("_shared").isNull()).withColumn(name, F.lit(1).cast("bigint"))
    return ranked.unionByName(alone).drop("_shared").select(*df.columns, name)


def latest_snapshot(
    raw: DataFrame,
    specs: Specs | DataFrame,
    keys: Sequence[str] = ("feed", "request_key"),
    cols: Sequence[str] = SNAPSHOT_COLS,
) -> DataFrame:
    """Newest ok response per request: greatest ``fetched_at``, ties to the greatest body.

    Only ok rows compete, so a failed fetch never replaces an earlier good snapshot. Strings compare
    by UTF-8 bytes, which is code-point order.
    """
    good = ok_responses(raw, specs)
    return newest(good, keys, ("fetched_at", "body"), cols)


def day_snapshots(raw: DataFrame, specs: Specs | DataFrame, cols: Sequence[str] = SNAPSHOT_COLS) -> DataFrame:
    """Newest ok response per request and run date."""
    return latest_snapshot(raw, specs, keys=("feed", "request_key", "run_date"), cols=cols)


def parse_payloads(
    responses: DataFrame,
    specs: Specs | DataFrame,
    fields: Sequence[tuple[str, str]],
    keep: Sequence[str] = ("feed", "request_key", "run_date", "fetched_at"),
) -> DataFrame:
    """Turn ok bodies into typed rows, one per record, keeping where each came from and ``pos``.

    ``fields`` lists ``(name, type)``. Strings are kept exactly as stored; numeric types convert from a
    JSON number or from text holding a number, else null. Decimals keep every digit of the text.
    """
    recs = ok_records(responses, specs, keep=keep)
    out = [F.col(c) for c in keep] + [F.col("pos")]
    for name, dtype in fields:
        out.append(typed_field(F.col("rec"), name, dtype).alias(name))
    return recs.select(*out)


def typed_field(rec: Column, name: str, dtype: str) -> Column:
    """One record field converted to ``dtype`` by the rules of :func:`parse_payloads`."""
    d = dtype.lower().strip()
    if d == "string":
        return J.as_text(rec, name)
    if d in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
        return J.integer(rec, name, dtype=d)
    if d.startswith("decimal") or d in ("double", "float"):
        return J.number(rec, name, dtype=d)
    if d == "boolean":
        node = J.get(rec, name)
        return F.when(J.kind(node) == "BOOLEAN", F.try_variant_get(node, "$", "boolean"))
    return F.try_variant_get(rec, J.field_path(name), d)


def split_by_verdict(responses: DataFrame, specs: Specs | DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write ok rows to a clean table and the others, with their verdicts, to a quarantine table.

    One pass and one parse: rows are written once, partitioned by zone, so ``root/zone=clean`` and
    ``root/zone=quarantine`` are the two tables, each readable on its own. Returns both as read back.
    """
    classified = with_verdict(responses, specs)
    zone = F.when(F.col("verdict") == F.lit(OK), F.lit("clean")).otherwise(F.lit("quarantine"))
    classified.withColumn("zone", zone).write.mode("overwrite").partitionBy("zone").parquet(root)
    spark = responses.sparkSession
    schema = classified.schema
    cols = list(responses.columns)
    clean = spark.read.schema(schema).parquet(f"{root}/zone=clean").select(*cols)
    bad = spark.read.schema(schema).parquet(f"{root}/zone=quarantine").select(*cols, "verdict")
    return clean, bad


SNAPSHOT_SCHEMA = "feed string, request_key string, run_date date, fetched_at timestamp_ntz, attempts int, body string"


def merge_snapshots(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Reduce snapshot rows to the newest per request (greatest ``fetched_at``, ties to the greatest body)."""
    return newest(df, ("feed", "request_key"), ("fetched_at", "body"), tuple(SNAPSHOT_COLS) + tuple(extra))
