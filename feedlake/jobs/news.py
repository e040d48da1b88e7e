"""News jobs: the article table and the ticker, topic, source and sentiment views built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.jobs import read_table, replaced
from feedlake.operators import graph, model, news, tables
from feedlake.operators.stories import story_clusters
from feedlake.sources.specs import load_specs
from feedlake.storage import work_dir


def _inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "responses", spread=True), load_specs(read_table(spark, tables_dir, "feed_specs"))


def _articles(spark: SparkSession, tables_dir: str, fields=news.ARTICLE_FIELDS) -> DataFrame:
    raw, specs = _inputs(spark, tables_dir)
    return news.articles(raw, specs, fields)


def article_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The distinct article table, written to ``path`` in place of the previous one and read back."""
    raw, specs = _inputs(spark, tables_dir)
    return replaced(news.news_articles(raw, specs), path or work_dir(spark, "articles"))


def news_record_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inferred schema of news records: one row per leaf with its type and non-null count."""
    from feedlake.operators.payloads import ok_records

    raw, specs = _inputs(spark, tables_dir)
    recs = ok_records(raw.where(F.col("feed") == F.lit(news.NEWS_FEED)), specs, keep=())
    return tables.profile_json_records(recs.select("rec"))


def ticker_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sentiment per ticker."""
    return news.ticker_sentiment_daily(_articles(spark, tables_dir, ("published", "tickers")))


def ticker_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker sentiment with day-over-day change and a seven-day mean."""
    return news.ticker_sentiment_trend(ticker_daily(spark, tables_dir))


def top_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most mentioned tickers per day."""
    return news.top_tickers_daily(ticker_daily(spark, tables_dir))


def topic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct articles and mean relevance per topic and day."""
    return news.topic_counts_daily(_articles(spark, tables_dir, ("published", "topics")))


def ticker_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker pairs mentioned together, with their article counts."""
    return news.ticker_comentions(_articles(spark, tables_dir, ("tickers",)))


def ticker_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the co-mention graph; lone tickers are their own component.

    The article table is checkpointed once, since both the nodes and the links are read from it.
    """
    arts = _articles(spark, tables_dir, ("tickers",)).checkpoint(eager=True)
    nodes = arts.select(F.explode("tickers.ticker").alias("node")).where(F.col("node").isNotNull())
    pairs = news.ticker_comentions(arts)
    comps = graph.connected_components(nodes, pairs, src="ticker_a", dst="ticker_b")
    return comps.select(F.col("node").alias("ticker"), "component", "size")


def ticker_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of the co-mention graph, with ranks by score rounded to nine decimals."""
    from pyspark.sql import Window

    pairs = news.ticker_comentions(_articles(spark, tables_dir, ("tickers",)))
    scores = graph.pagerank(pairs, src="ticker_a", dst="ticker_b", weight="articles")
    rounded = F.round("score", 9)
    return scores.select(
        F.col("node").alias("ticker"), "score", F.rank().over(Window.orderBy(rounded.desc())).cast("int").alias("rank")
    )


def label_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles and ticker entries whose label disagrees with their score."""
    return news.label_score_check(_articles(spark, tables_dir, ("overall_score", "overall_label", "tickers")))


def freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from publication to first landing, per source."""
    return news.news_freshness(_articles(spark, tables_dir, ("published", "source")))


def new_articles_per_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per news poll, and how many were new to its request."""
    raw, specs = _inputs(spark, tables_dir)
    return news.poll_new_articles(raw, specs)


def trending_title_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words per day that titles use more than the week before suggests."""
    return news.trending_terms(_articles(spark, tables_dir, ("published", "title")))


def source_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles, mean score and bullish share per source and day."""
    return news.news_source_daily(_articles(spark, tables_dir, ("published", "source", "overall_score", "overall_label")))


def distinct_tickers_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tickers per day, with exact article counts."""
    return news.approx_distinct_tickers_daily(_articles(spark, tables_dir, ("published", "tickers")))


CUTOFF = dt.date(2024, 3, 1)


def sentiment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on articles published before March 2024, save the model, label the articles from March on.

    Held-out labels never reach training: the model is fitted on earlier articles only and predicts
    from the later articles' id, title and summary.
    """
    arts = _articles(spark, tables_dir, ("title", "summary", "published", "overall_label"))
    usable = arts.where(F.col("published").isNotNull() & F.col("title").isNotNull() & F.col("overall_label").isNotNull())
    # Fitting passes over the training rows several times and prediction once more: build them once.
    usable = usable.checkpoint(eager=True)
    fitted = model.train_label_model(usable, CUTOFF, work_dir(spark, "label-model"))
    later = usable.where(F.col("published") >= F.lit(CUTOFF)).select("id", "title", "summary")
    return model.predict_labels(fitted, later)


def stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles from different sources that report the same story, grouped into clusters."""
    return story_clusters(read_table(spark, tables_dir, "wire_articles"))
