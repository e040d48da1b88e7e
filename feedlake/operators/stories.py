"""Story clusters: articles from different sources that report the same story.

Sites reprint a text whole, cut it, change words or retell it, so two reports of a story share many pairs of
neighbouring words, though often neither text resembles the other as a whole. For each word pair, the articles
of some days that hold it stand in one line, and neighbours in a line are counted as sharing it. Articles that are
neighbours for enough of their word pairs are linked, and links join into clusters. A line of any length
gives one count per article, never all pairs of its articles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.graph import component_roots


def word_pairs(text: Column) -> Column:
    """Distinct pairs of neighbouring words, letters and digits only, in lower case; a single word stands alone."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1)))
    pairs = F.transform(F.arrays_zip(words.alias("a"), following.alias("b")), lambda z: F.concat_ws(" ", z["a"], z["b"]))
    return F.array_distinct(F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.least(F.size(words), F.lit(1)))))


def story_clusters(articles: DataFrame, share: float = 0.15, least: int = 3, days: int = 7) -> DataFrame:
    """``(article_id, story_id, articles, sources)`` for every article of a story that two or more sources report.

    Two articles published within ``days`` days are linked when they are neighbours for ``share`` of the shorter
    one's word pairs, and for ``least`` of them or all it has. ``story_id`` is the story's smallest article id.
    Summaries are compared, or titles where there is no summary; articles without words belong to no story.
    Sources compare without case and surrounding space; an article without a source counts for none.
    """
    text = F.when(F.trim("summary") != "", F.col("summary")).otherwise(F.col("title"))
    week = F.floor(F.unix_date(F.to_date("published")) / days)
    worded = articles.select(F.col("article_id").alias("id"), week.alias("week"), word_pairs(text).alias("pairs")).where(F.size("pairs") > 0)
    # In its own span of days and the next, so that any two articles close enough in time meet.
    held = worded.select("id", F.size("pairs").alias("n"), F.explode(F.array("week", F.col("week") + 1)).alias("week"), F.transform("pairs", lambda p: F.xxhash64(p)).alias("pairs"))
    held = held.select("id", "n", "week", F.explode("pairs").alias("pair"))
    line = Window.partitionBy("pair", "week").orderBy("id")
    meeting = held.select("pair", "id", "n", F.lead(F.struct("id", "n")).over(line).alias("next")).where("next is not null")
    shorter = F.least("n", "next.n")
    shared = meeting.groupBy("id", F.col("next.id").alias("other"), shorter.alias("n")).agg(F.count_distinct("pair").alias("shared"))
    links = shared.where((F.col("shared") >= share * F.col("n")) & (F.col("shared") >= F.least("n", F.lit(least)))).select("id", "other").checkpoint()
    stories = component_roots(links, "id", "other").select(F.col("node").alias("article_id"), F.col("component").alias("story_id"))
    source = F.lower(F.trim("source"))
    told = stories.join(articles.select("article_id", source.alias("source")), "article_id")
    size = told.groupBy("story_id").agg(F.count_distinct("article_id").alias("articles"), F.count_distinct("source").alias("sources")).where("sources > 1")
    return stories.join(size, "story_id").select("article_id", "story_id", "articles", "sources")
