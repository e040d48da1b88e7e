"""News analytics: the distinct article table and what is built on it.

An article is a record of the news feed's ``$.items`` with an integer ``id``. The same article arrives
in many bodies; its columns come from the newest landing that holds it (greatest ``fetched_at``, ties
to the greatest body, then the first place in the array).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import json as J
from feedlake.operators.payloads import OK, explode_records, payload_columns, with_body_rank
from feedlake.sources.specs import Specs, as_specs

NEWS_FEED = "news_sentiment"
PUBLISHED_PATTERN = r"^\d{8}T\d{6}$"

# The five sentiment labels and the score bounds the bodies state:
# score <= -0.3 bearish; <= -0.1 slightly_bearish; < 0.1 neutral; < 0.3 slightly_bullish; else bullish.
LABELS = ("bearish", "slightly_bearish", "neutral", "slightly_bullish", "bullish")
BULLISH = ("bullish", "slightly_bullish")


def label_for_score(score: Column) -> Column:
    """The label the stated bounds give a score; null for a null score."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score <= -0.3, F.lit("bearish"))
        .when(score <= -0.1, F.lit("slightly_bearish"))
        .when(score < 0.1, F.lit("neutral"))
        .when(score < 0.3, F.lit("slightly_bullish"))
        .otherwise(F.lit("bullish"))
    )


def parse_published(text: Column) -> Column:
    """``yyyyMMddTHHmmss`` text as a timestamp without zone; any other form, or an impossible date, is null."""
    ok = text.rlike(PUBLISHED_PATTERN)

    def part(start: int, n: int) -> Column:
        return F.substring(text, start, n).cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2).cast("decimal(8,6)"))
    return F.when(ok, ts)


def ticker_entries(rec: Column) -> Column:
    """The record's ``tickers`` as ``array<struct<ticker, relevance, score, label>>``; numbers may be text."""
    arr = F.try_variant_get(rec, "$.tickers", "array<variant>")
    return F.transform(
        arr,
        lambda t: F.struct(
            J.as_text(t, "ticker").alias("ticker"),
            J.number(t, "relevance").alias("relevance"),
            J.number(t, "score").alias("score"),
            J.as_text(t, "label").alias("label"),
        ),
    )


def topic_entries(rec: Column) -> Column:
    """The record's ``topics`` as ``array<struct<topic, relevance>>``."""
    arr = F.try_variant_get(rec, "$.topics", "array<variant>")
    return F.transform(arr, lambda t: F.struct(J.as_text(t, "topic").alias("topic"), J.number(t, "relevance").alias("relevance")))


ARTICLE_FIELDS = ("title", "url", "published", "source", "overall_score", "overall_label", "summary", "tickers", "topics")


def _field(rec: Column, name: str) -> Column:
    if name == "published":
        return parse_published(J.as_text(rec, "published"))
    if name == "overall_score":
        return J.number(rec, "overall_score")
    if name == "tickers":
        return ticker_entries(rec)
    if name == "topics":
        return topic_entries(rec)
    return J.as_text(rec, name)


def news_records(responses: DataFrame, specs: Specs | DataFrame, feed: str = NEWS_FEED) -> DataFrame:
    """One row per record with an integer id of every ok news response.

    Columns: ``request_key``, ``fetched_at``, ``_tie`` (the body's rank among landings with the same
    fetch time, so that "ties to the greatest body" needs no body downstream), ``pos``, ``id``, ``rec``.
    The body is parsed once.
    """
    spec_map = as_specs(specs)
    news = responses.where(F.col("feed") == F.lit(feed))
    ranked = with_body_rank(news)
    verdict, records = payload_columns(spec_map)
    staged = ranked.select("request_key", "run_date", "fetched_at", "_tie", F.when(verdict == F.lit(OK), records).alias("_records"))
    recs = explode_records(staged, ("request_key", "run_date", "fetched_at", "_tie"))
    node = J.get(F.col("rec"), "id")
    rid = F.when(J.is_json_integer(node), F.try_variant_get(node, "$", "bigint"))
    return recs.withColumn("id", rid).where(F.col("id").isNotNull())


def articles(responses: DataFrame, specs: Specs | DataFrame, fields: Sequence[str] = ARTICLE_FIELDS, feed: str = NEWS_FEED) -> DataFrame:
    """The distinct article table: one row per id with ``fields`` from its newest landing, plus
    ``first_seen``, ``last_seen`` and ``appearances`` (records holding it, repeated landings included).

    One aggregate per id; the newest version is a struct maximum, combined on the map side.
    """
    recs = news_records(responses, specs, feed)
    version = F.struct(
        F.col("fetched_at").alias("t"), F.col("_tie").alias("b"), (-F.col("pos")).alias("p"), *[_field(F.col("rec"), f).alias(f) for f in fields]
    )
    agg = recs.groupBy("id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("appearances"),
        F.max(version).alias("_v"),
    )
    return agg.select("id", *[F.col("_v")[f].alias(f) for f in fields], "first_seen", "last_seen", "appearances")


def news_articles(responses: DataFrame, specs: Specs | DataFrame) -> DataFrame:
    """The article table's published columns."""
    fields = ("title", "url", "published", "source", "overall_score", "overall_label")
    return articles(responses, specs, fields)


def _ticker_rows(arts: DataFrame) -> DataFrame:
    dated = arts.where(F.col("published").isNotNull())
    return dated.select("id", F.to_date("published").alias("day"), F.explode("tickers").alias("t")).select(
        "id", "day", F.col("t.ticker").alias("ticker"), F.col("t.score").alias("score"), F.col("t.relevance").alias("relevance")
    )


def ticker_sentiment_daily(arts: DataFrame) -> DataFrame:
    """Per ticker and publication day: articles, mean entry score and relevance-weighted score."""
    rows = _ticker_rows(arts)
    weighted_ok = F.col("score").isNotNull() & F.col("relevance").isNotNull() & (F.col("relevance") > 0)
    return rows.groupBy("ticker", "day").agg(
        F.count_distinct("id").alias("articles"),
        F.avg("score").alias("avg_score"),
        (F.sum(F.when(weighted_ok, F.col("score") * F.col("relevance"))) / F.sum(F.when(weighted_ok, F.col("relevance")))).alias("weighted_score"),
    )


def trend(daily: DataFrame, entity: str, day: str, value: str, prev_name: str) -> DataFrame:
    """Each entity's value per day with the previous day that has a row, its value and a 7-day mean.

    Adds ``prev_name``, ``prev_value`` and ``ma7``. The moving mean is a range frame over calendar days
    [day - 6, day]; missing days are simply absent. Partitions are one entity's days, so they stay
    small however many entities there are.
    """
    ordered = Window.partitionBy(entity).orderBy(day)
    by_days = Window.partitionBy(entity).orderBy(F.unix_date(F.col(day))).rangeBetween(-6, 0)
    return daily.select(
        entity,
        day,
        value,
        F.lag(day).over(ordered).alias(prev_name),
        F.lag(value).over(ordered).alias("prev_value"),
        F.avg(value).over(by_days).alias("ma7"),
    )


def ticker_sentiment_trend(daily: DataFrame) -> DataFrame:
    """The trend view of ticker sentiment: change against the previous day with a row, and a 7-day mean."""
    base = daily.where(F.col("avg_score").isNotNull()).select("ticker", "day", "avg_score")
    out = trend(base, "ticker", "day", "avg_score", "prev_day")
    return out.select("ticker", "day", "avg_score", "prev_day", (F.col("avg_score") - F.col("prev_value")).alias("change"), "ma7")


def top_per_group(df: DataFrame, group: str, order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1, 2, ...

    A row-number filter lets Spark cut each group to ``n`` rows before the shuffle (window group limit).
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= n)


def top_tickers_daily(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most mentioned tickers of each day."""
    top = top_per_group(daily.select("day", "ticker", "articles"), "day", [F.desc("articles"), F.asc("ticker")], n)
    return top.select("day", "rank", "ticker", "articles")


def topic_counts_daily(arts: DataFrame) -> DataFrame:
    """Per topic and publication day: distinct articles and mean relevance."""
    dated = arts.where(F.col("published").isNotNull())
    rows = dated.select("id", F.to_date("published").alias("day"), F.explode("topics").alias("t"))
    return rows.groupBy(F.col("t.topic").alias("topic"), "day").agg(
        F.count_distinct("id").alias("articles"), F.avg("t.relevance").alias("avg_relevance")
    )


def ticker_sets(arts: DataFrame) -> DataFrame:
    """Per article, its distinct non-null tickers sorted in code-point order."""
    tickers = F.array_sort(F.array_distinct(F.filter(F.transform("tickers", lambda t: t["ticker"]), lambda x: x.isNotNull())))
    return arts.select("id", tickers.alias("tickers"))


def ticker_comentions(arts: DataFrame) -> DataFrame:
    """Unordered ticker pairs named by the same article, with the number of such articles.

    Pairs are formed inside one article's own ticker list, which is short; no join pairs rows.
    """
    sets = ticker_sets(arts)
    pairs = F.flatten(
        F.transform(
            "tickers",
            lambda a, i: F.transform(F.slice("tickers", i + 2, F.greatest(F.size("tickers") - i - 1, F.lit(0))), lambda b: F.struct(a.alias("ticker_a"), b.alias("ticker_b"))),
        )
    )
    exploded = sets.where(F.size("tickers") >= 2).select("id", F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.ticker_a").alias("ticker_a"), F.col("p.ticker_b").alias("ticker_b")).agg(F.count(F.lit(1)).alias("articles"))


def label_score_check(arts: DataFrame) -> DataFrame:
    """Articles and ticker entries whose label disagrees with the label their score implies."""
    art = arts.where(F.col("overall_score").isNotNull()).select(
        "id", F.lit(None).cast("string").alias("ticker"), F.col("overall_score").alias("score"), F.col("overall_label").alias("label")
    )
    ent = arts.select("id", F.explode("tickers").alias("t")).select(
        "id", F.col("t.ticker").alias("ticker"), F.col("t.score").alias("score"), F.col("t.label").alias("label")
    ).where(F.col("score").isNotNull())
    both = art.unionByName(ent).withColumn("expected_label", label_for_score(F.col("score")))
    return both.where(~F.col("label").eqNullSafe(F.col("expected_label")))


def news_freshness(arts: DataFrame) -> DataFrame:
    """Per source: articles, lower median and maximum of seconds from publication to first landing.

    Delays count whole-second boundaries crossed (the floor of the exact difference), so a landing
    half a second before publication is -1 s.
    """
    from feedlake.operators.quality import nearest_rank

    micros = F.timestamp_diff("MICROSECOND", F.col("published"), F.col("first_seen"))
    dated = arts.where(F.col("published").isNotNull()).select("source", "id", F.floor(micros / F.lit(1_000_000)).alias("delay"))
    totals = dated.groupBy("source").agg(F.count(F.lit(1)).alias("articles"), F.max("delay").cast("bigint").alias("max_delay_s"))
    median = nearest_rank(dated, ("source",), "delay", {"median_delay_s": "0.5"}).withColumnRenamed("source", "_source")
    out = totals.join(median, F.col("source").eqNullSafe(F.col("_source")))
    return out.select("source", "articles", F.col("median_delay_s").cast("bigint"), "max_delay_s")


def news_source_daily(arts: DataFrame) -> DataFrame:
    """Per source and publication day: articles, mean score and share of bullish labels."""
    dated = arts.where(F.col("published").isNotNull())
    return dated.groupBy("source", F.to_date("published").alias("day")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg("overall_score").alias("avg_score"),
        F.avg(F.col("overall_label").isin(*BULLISH).cast("double")).alias("bullish_share"),
    )


def approx_distinct_tickers_daily(arts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per publication day: an estimate of distinct tickers (HyperLogLog++, relative error ``rsd``) and the
    exact number of articles with at least one ticker entry.

    Each article comes first as one row, so that a day keeps one sketch and not one for each of its articles.
    """
    dated = arts.where(F.col("published").isNotNull() & (F.size("tickers") > 0))
    named = dated.groupBy("id", F.to_date("published").alias("day")).agg(F.flatten(F.collect_list("tickers.ticker")).alias("names"))
    rows = named.select("id", "day", F.posexplode("names").alias("pos", "ticker"))
    return rows.groupBy("day").agg(
        F.approx_count_distinct("ticker", rsd).alias("tickers"), F.count_if((F.col("pos") == 0) & F.col("id").isNotNull()).alias("articles")
    )


def poll_new_articles(responses: DataFrame, specs: Specs | DataFrame, feed: str = NEWS_FEED) -> DataFrame:
    """For each poll (request key and fetch time) of the news feed: distinct articles, and how many of
    them no earlier poll of that request had brought.

    An id is new in a poll exactly when the poll's time is the id's first time for that request, so two
    grouped counts and one join replace any comparison between polls.
    """
    spec_map = as_specs(specs)
    news = responses.where(F.col("feed") == F.lit(feed))
    verdict, records = payload_columns(spec_map)
    staged = news.select("request_key", "fetched_at", F.when(verdict == F.lit(OK), records).alias("_records")).where(
        F.col("_records").isNotNull()
    )
    polls = staged.select("request_key", "fetched_at").distinct()
    recs = explode_records(staged, ("request_key", "fetched_at"))
    node = J.get(F.col("rec"), "id")
    ids = recs.select(
        "request_key", "fetched_at", F.when(J.is_json_integer(node), F.try_variant_get(node, "$", "bigint")).alias("id")
    ).where(F.col("id").isNotNull()).distinct()
    per_poll = ids.groupBy("request_key", "fetched_at").agg(F.count(F.lit(1)).alias("articles"))
    first = ids.groupBy("request_key", "id").agg(F.min("fetched_at").alias("fetched_at"))
    new = first.groupBy("request_key", "fetched_at").agg(F.count(F.lit(1)).alias("new_articles"))
    out = polls.join(per_poll, ["request_key", "fetched_at"], "left").join(new, ["request_key", "fetched_at"], "left")
    return out.select(
        "request_key", "fetched_at", F.coalesce("articles", F.lit(0)).alias("articles"), F.coalesce("new_articles", F.lit(0)).alias("new_articles")
    )


def trending_terms(articles: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` words per day that titles use more than the seven days before would lead one to expect.

    With N articles on the day and B in the seven calendar days before it, a word in n and b of them is
    expected N * b / B times, and its surge is n less that. Ranks compare n * B - N * b, which is exact and
    orders a day's words alike. Days without articles in the week before have no rows.
    """
    dated = articles.where("published is not null").select("id", F.unix_date(F.to_date("published")).alias("d"), F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))).alias("terms"))
    days = dated.groupBy("d").agg(F.count("*").alias("articles"))
    days = days.withColumn("before", F.sum("articles").over(Window.orderBy("d").rangeBetween(-7, -1))).where("before > 0")
    uses = dated.select("d", F.explode("terms").alias("term")).groupBy("d", "term").agg(F.count("*").alias("n"))
    uses = uses.withColumn("b", F.coalesce(F.sum("n").over(Window.partitionBy("term").orderBy("d").rangeBetween(-7, -1)), F.lit(0)))
    gain = F.col("n").cast("decimal(18,0)") * F.col("before").cast("decimal(18,0)") - F.col("articles").cast("decimal(18,0)") * F.col("b").cast("decimal(18,0)")
    surging = uses.join(days, "d").withColumn("gain", gain).where("gain > 0")
    ranked = top_per_group(surging, "d", [F.desc("gain"), F.asc("term")], top)
    expected = F.col("articles") * F.col("b") / F.col("before")
    return ranked.select(F.date_from_unix_date("d").alias("day"), "rank", "term", F.col("n").alias("articles"), expected.alias("expected"), (F.col("gain").cast("double") / F.col("before")).alias("surge"))
