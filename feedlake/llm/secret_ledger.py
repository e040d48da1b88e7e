"""Secrets in versioned texts, with a ledger of contents already scanned.

Every version of every path is addressed by the SHA-256 of its content. A ledger keeps, for each content and
each version of a rule, what the rule found there. A scan runs a rule only over contents the ledger doesn't
know for that version of the rule, however many paths and versions hold them, and then joins the ledger's
findings back to all of them. Raising a rule's version makes the next scan run that one rule again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: text matching ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)

LEDGER = "blob string, kind string, version int, start long, end long"


def _matches(text: Column, rule: Rule) -> Column:
    """Each match's distance from the previous one, its length and whether it is long enough, in order."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    length = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length)
    enough = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda m: F.char_length(m) >= rule.least)
    found = F.arrays_zip(between.alias("between"), length.alias("length"), enough.alias("enough"))
    return F.when(text.rlike(rule.pattern), F.slice(found, 1, F.size(length)))


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for ``blobs`` (``blob``, ``text`` and ``known``, the rules ``kind:version`` not to run).

    A rule that finds nothing in a content leaves one row without a span, so the content counts as scanned.
    """
    runs = [
        F.when(~F.array_contains("known", f"{r.kind}:{r.version}"), F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _matches(F.col("text"), r).alias("found")))
        for r in rules
    ]
    run = blobs.select("blob", F.explode(F.array(*runs)).alias("run")).where("run is not null")
    each = run.select("blob", "run.kind", "run.version", F.posexplode_outer("run.found").alias("place", "match"))
    before = Window.partitionBy("blob", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.between") + F.col("match.length")).over(before)
    spans = each.withColumn("end", F.when(F.col("match.enough"), end)).withColumn("start", F.col("end") - F.col("match.length"))
    return spans.select("blob", "kind", "version", F.col("start").cast("long"), F.col("end").cast("long"))


def scan_secrets(versions: DataFrame, ledger: str, keys: tuple[str, ...] = ("doc_id",), text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(*keys, blob, secrets)`` for each row of ``versions``.

    ``secrets`` lists ``(start, turn, end, kind)`` by start, then in the order of ``rules`` (``turn``);
    positions count code points and ``end`` is exclusive. Matches of one rule don't overlap; a match that
    is too short is dropped and the search goes on behind it. ``ledger`` is a folder of Parquet files, which
    the scan creates or adds to. A null text counts as empty, and has no secret. Rows that repeat a key each
    get their own row; null keys are kept. Columns other than keys and text are ignored.
    """
    spark = versions.sparkSession
    texts = versions.select(F.struct(*keys).alias("key"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("known"))
    blobs = texts.select("blob", "text").dropDuplicates(["blob"]).join(known.hint("merge"), "blob", "left")
    blobs = blobs.withColumn("known", F.coalesce("known", F.array().cast("array<string>")))
    scan_blobs(blobs, rules).write.mode("append").parquet(ledger)

    turn = F.coalesce(*(F.when((F.col("kind") == r.kind) & (F.col("version") == r.version), i) for i, r in enumerate(rules)))
    found = spark.read.schema(LEDGER).parquet(ledger).withColumn("turn", turn).where("start is not null and turn is not null")
    found = found.groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", "turn", "end", "kind"))).alias("secrets"))
    paths = texts.select("key", "blob").join(found, "blob", "left")
    return paths.select("key.*", "blob", F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType)).alias("secrets"))
