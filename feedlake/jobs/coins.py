"""Coin jobs: typed ranking rows, daily prices and trends, rank moves, the catalog and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.jobs import read_table, replaced
from feedlake.operators import coins, market, news, payloads
from feedlake.sources.specs import load_specs
from feedlake.storage import work_dir

# The typed record of the ranking feed.
RANKING_FIELDS = (("id", "string"), ("symbol", "string"), ("price", "decimal(38,18)"), ("rank", "int"), ("tier", "int"))


def _inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "responses", spread=True), load_specs(read_table(spark, tables_dir, "feed_specs"))


def ranking_coin_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed coin rows of every ok ranking response, one per record, with provenance and position."""
    raw, specs = _inputs(spark, tables_dir)
    ranking = raw.where(F.col("feed") == F.lit(coins.RANKING_FEED))
    out = payloads.parse_payloads(ranking, specs, RANKING_FIELDS)
    return out.withColumn("pos", F.col("pos").cast("int"))


def _day_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, specs = _inputs(spark, tables_dir)
    return coins.ranking_day_records(raw, specs)


def daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price spread per coin and run date across ranking pages."""
    return coins.coin_daily_prices(_day_records(spark, tables_dir))


def price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean price with change and seven-day mean."""
    return coins.coin_daily_trend(daily_prices(spark, tables_dir))


def price_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day moves of at least a fifth."""
    return coins.coin_price_anomalies(price_trend(spark, tables_dir))


def rank_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank changes per ranking page since its previous snapshot holding the coin."""
    return coins.coin_rank_moves(_day_records(spark, tables_dir))


def top_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest coins by market value per run date."""
    return coins.top_coins_daily(_day_records(spark, tables_dir))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, specs = _inputs(spark, tables_dir)
    return coins.coin_catalog_current(raw, specs)


def catalog_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The current coin catalog, written to ``path`` in place of the previous one and read back."""
    return replaced(_catalog(spark, tables_dir), path or work_dir(spark, "coin-catalog"))


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins added to or dropped from each catalog request between snapshots."""
    raw, specs = _inputs(spark, tables_dir)
    return coins.coin_listing_changes(raw, specs)


def shared_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols held by several catalog coins."""
    return coins.symbol_collisions(_catalog(spark, tables_dir))


def platform_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract addresses per coin and platform in the current catalog."""
    raw, specs = _inputs(spark, tables_dir)
    return coins.coin_platform_addresses(raw, specs)


def ranking_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked coins matched to catalog ids by normalised symbol."""
    raw, specs = _inputs(spark, tables_dir)
    return coins.catalog_ranking_coverage(raw, specs, coins.coin_catalog_current(raw, specs))


def identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog coins grouped by shared symbols or names."""
    return coins.coin_identity_groups(_catalog(spark, tables_dir))


def entity_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feeds mapped onto one long table of entity observations."""
    raw, specs = _inputs(spark, tables_dir)
    return coins.unify_sources(raw, specs)


def venue_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every venue's daily coin ranking, put together from its pages."""
    raw, specs = _inputs(spark, tables_dir)
    return market.venue_rankings(read_table(spark, tables_dir, "requests"), raw, specs)


def comoving_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each coin, the five coins whose daily price changes resemble its own most."""
    return market.coin_comovement(price_trend(spark, tables_dir))


def market_trend(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The daily coin index beside the news mood, written to ``path`` in place of the previous table."""
    raw, specs = _inputs(spark, tables_dir)
    articles = news.articles(raw, specs, ("published", "overall_score"))
    return replaced(market.market_trend(coins.ranking_day_records(raw, specs), articles), path or work_dir(spark, "market-trend"))
