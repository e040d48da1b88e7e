"""Coin analytics over the ranking feed (coins ranked per venue page) and the catalog feed.

Day snapshots are the newest ok response per request and run date; current snapshots the newest per
request. Records of the ranking feed sit at ``$.result.items``, the catalog's at the root array; a
record counts when its ``id`` is JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import json as J
from feedlake.operators.graph import connected_components
from feedlake.operators.news import top_per_group, trend
from feedlake.operators.payloads import day_snapshots, latest_snapshot, snapshot_records, with_body_rank
from feedlake.sources.specs import Specs, as_specs

RANKING_FEED = "coin_ranking"
CATALOG_FEED = "coin_list"


def normalise_symbol(value: Column) -> Column:
    """Trim white space at both ends and lower-case."""
    return F.lower(F.regexp_replace(value, r"^\s+|\s+$", ""))


def coin_records(snapshots: DataFrame, specs: Specs, keep: tuple[str, ...]) -> DataFrame:
    recs = snapshot_records(snapshots, specs, keep=keep)
    return recs.withColumn("id", J.text(F.col("rec"), "id")).where(F.col("id").isNotNull())


def ranking_day_records(raw: DataFrame, specs: Specs | DataFrame, feed: str = RANKING_FEED) -> DataFrame:
    """Records of every day snapshot of the ranking feed: request_key, run_date, fetched_at, pos, rec, id."""
    spec_map = as_specs(specs)
    snaps = day_snapshots(raw.where(F.col("feed") == F.lit(feed)), spec_map)
    return coin_records(snaps, spec_map, ("request_key", "run_date", "fetched_at"))


def coin_daily_prices(day_records: DataFrame) -> DataFrame:
    """Per coin and run date: listings, priced listings, exact min/max price and mean price."""
    price = J.number(F.col("rec"), "price", dtype="decimal(38,18)")
    rows = day_records.select("id", "run_date", price.alias("price"))
    return rows.groupBy("id", "run_date").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").cast("double").alias("avg_price"),
    )


def coin_daily_trend(prices: DataFrame) -> DataFrame:
    """Daily mean price with the change in percent against the previous day with a price, and a 7-day mean."""
    base = prices.where(F.col("avg_price").isNotNull()).select("id", "run_date", "avg_price")
    out = trend(base, "id", "run_date", "avg_price", "prev_date")
    change = (F.try_divide(F.col("avg_price"), F.col("prev_value")) - 1) * 100
    return out.select("id", "run_date", "avg_price", "prev_date", change.alias("change_pct"), "ma7")


def coin_price_anomalies(trend_rows: DataFrame, threshold_pct: float = 20.0) -> DataFrame:
    """Day-over-day moves of the mean price by at least ``threshold_pct`` percent."""
    moved = trend_rows.where(
        (F.col("prev_date") == F.date_sub(F.col("run_date"), 1)) & (F.abs(F.col("change_pct")) >= threshold_pct)
    )
    return moved.select(
        "id", "run_date", "avg_price", "change_pct", F.when(F.col("change_pct") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction")
    )


def coin_rank_moves(day_records: DataFrame) -> DataFrame:
    """Per ranking page and coin, the rank change since the page's previous snapshot holding the coin."""
    rank = J.integer(F.col("rec"), "rank", dtype="int")
    ranks = day_records.select("request_key", "id", "run_date", rank.alias("rank")).where(F.col("rank").isNotNull())
    best = ranks.groupBy("request_key", "id", "run_date").agg(F.min("rank").alias("rank"))
    w = Window.partitionBy("request_key", "id").orderBy("run_date")
    moved = best.select(
        "request_key", "id", "run_date", "rank", F.lag("run_date").over(w).alias("prev_run_date"), F.lag("rank").over(w).alias("prev_rank")
    ).where(F.col("prev_run_date").isNotNull())
    return moved.withColumn("move", (F.col("prev_rank") - F.col("rank")).cast("int"))


def top_coins_daily(day_records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` coins with the largest market value per run date."""
    cap = J.integer(F.col("rec"), "market_cap", dtype="decimal(38,0)")
    caps = day_records.select("run_date", "id", cap.alias("market_cap")).where(F.col("market_cap").isNotNull())
    best = caps.groupBy("run_date", "id").agg(F.max("market_cap").alias("market_cap"))
    top = top_per_group(best, "run_date", [F.desc("market_cap"), F.asc("id")], n)
    return top.select("run_date", "rank", "id", "market_cap")


def currentcoin_records(raw: DataFrame, specs: Specs | DataFrame, feed: str) -> DataFrame:
    """Records of each request's current snapshot of ``feed``, with the snapshot's fetch time and body rank."""
    spec_map = as_specs(specs)
    snaps = with_body_rank(latest_snapshot(raw.where(F.col("feed") == F.lit(feed)), spec_map))
    return coin_records(snaps, spec_map, ("request_key", "fetched_at", "_tie"))


def _newest_listing(recs: DataFrame, fields: dict[str, Column]) -> Column:
    return F.max(F.struct(F.col("fetched_at").alias("t"), F.col("_tie").alias("b"), (-F.col("pos")).alias("p"), *[c.alias(k) for k, c in fields.items()]))


def coin_catalog_current(raw: DataFrame, specs: Specs | DataFrame, feed: str = CATALOG_FEED) -> DataFrame:
    """One row per catalog coin id: normalised symbol and name from the newest snapshot listing it,
    and the number of catalog requests whose current snapshot lists it."""
    recs = currentcoin_records(raw, specs, feed)
    fields = {"symbol": normalise_symbol(J.as_text(F.col("rec"), "symbol")), "name": J.as_text(F.col("rec"), "name")}
    agg = recs.groupBy("id").agg(F.count_distinct("request_key").alias("requests"), _newest_listing(recs, fields).alias("_v"))
    return agg.select("id", F.col("_v.symbol").alias("symbol"), F.col("_v.name").alias("name"), "requests")


def coin_listing_changes(raw: DataFrame, specs: Specs | DataFrame, feed: str = CATALOG_FEED) -> DataFrame:
    """Coins added to or dropped from each catalog request between consecutive day snapshots.

    Each snapshot learns its predecessor's date from a window over the request's own days; ids of the
    predecessor are keyed by the successor's date, and two anti joins give the additions and removals.
    """
    spec_map = as_specs(specs)
    snaps = day_snapshots(raw.where(F.col("feed") == F.lit(feed)), spec_map)
    w = Window.partitionBy("request_key").orderBy("run_date")
    order = snaps.select("request_key", "run_date", F.lag("run_date").over(w).alias("prev_run_date"))
    ids = coin_records(snaps, spec_map, ("request_key", "run_date")).select("request_key", "run_date", "id").distinct()
    pairs = order.where(F.col("prev_run_date").isNotNull())
    current = ids.join(pairs, ["request_key", "run_date"])
    earlier = ids.withColumnRenamed("run_date", "prev_run_date").join(pairs, ["request_key", "prev_run_date"])
    key = ["request_key", "run_date", "prev_run_date", "id"]
    added = current.select(*key).join(earlier.select(*key), key, "left_anti").withColumn("change", F.lit("added"))
    removed = earlier.select(*key).join(current.select(*key), key, "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed)


def symbol_collisions(catalog: DataFrame) -> DataFrame:
    """Symbols shared by two or more catalog ids, with the ids sorted."""
    shared = catalog.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ids"), F.array_sort(F.collect_list("id")).alias("id_list")
    )
    return shared.where(F.col("ids") >= 2)


def coin_platform_addresses(raw: DataFrame, specs: Specs | DataFrame, feed: str = CATALOG_FEED) -> DataFrame:
    """Distinct (id, platform, address) of the catalog's current snapshots; addresses as stored."""
    recs = currentcoin_records(raw, specs, feed)
    platforms = F.try_variant_get(F.col("rec"), "$.platforms", "map<string,variant>")
    rows = recs.select("id", F.explode(platforms).alias("platform", "_addr"))
    return rows.select("id", "platform", F.try_variant_get(F.col("_addr"), "$", "string").alias("address")).distinct()


def catalog_ranking_coverage(raw: DataFrame, specs: Specs | DataFrame, catalog: DataFrame, feed: str = RANKING_FEED) -> DataFrame:
    """Each ranked coin's normalised symbol and the number of catalog ids sharing it."""
    recs = currentcoin_records(raw, specs, feed)
    fields = {"symbol": normalise_symbol(J.as_text(F.col("rec"), "symbol"))}
    ranked = recs.groupBy("id").agg(_newest_listing(recs, fields).alias("_v")).select("id", F.col("_v.symbol").alias("symbol"))
    per_symbol = catalog.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("catalog_ids"))
    out = ranked.join(per_symbol, "symbol", "left")
    return out.select("id", "symbol", F.coalesce("catalog_ids", F.lit(0)).cast("bigint").alias("catalog_ids"))


def coin_identity_groups(catalog: DataFrame) -> DataFrame:
    """Catalog ids linked by an equal symbol or an equal trimmed, lower-cased non-empty name, chained.

    Each shared value links its ids to the value's smallest id (a star), never pairing all members.
    """
    names = catalog.select("id", "symbol", normalise_symbol(F.col("name")).alias("name_key"))
    sym = names.where(F.col("symbol").isNotNull()).select("id", F.col("symbol").alias("k"))
    nam = names.where(F.col("name_key").isNotNull() & (F.col("name_key") != "")).select("id", F.concat(F.lit("name:"), F.col("name_key")).alias("k"))
    sym = sym.select("id", F.concat(F.lit("symbol:"), F.col("k")).alias("k"))
    keyed = sym.unionByName(nam)
    hubs = keyed.groupBy("k").agg(F.min("id").alias("hub"))
    edges = keyed.join(hubs, "k").select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    comps = connected_components(catalog.select(F.col("id").alias("node")), edges)
    return comps.select(F.col("node").alias("id"), F.col("component").alias("group_id"), "size")


def unify_sources(raw: DataFrame, specs: Specs | DataFrame) -> DataFrame:
    """One long table of entity observations from every feed's day snapshots.

    News: each ticker entry (ticker, the article's publication time, the entry's score). Ranking: each
    coin (upper-cased trimmed symbol, the snapshot's fetch time, its price). The catalog gives nothing.
    """
    from feedlake.operators.news import NEWS_FEED, parse_published, ticker_entries

    spec_map = as_specs(specs)
    snaps = day_snapshots(raw.where(F.col("feed").isin(NEWS_FEED, RANKING_FEED)), spec_map)
    recs = snapshot_records(snaps, spec_map, keep=("feed", "fetched_at"))
    news = recs.where(F.col("feed") == F.lit(NEWS_FEED)).select(
        "feed", parse_published(J.as_text(F.col("rec"), "published")).alias("observed_at"), F.explode(ticker_entries(F.col("rec"))).alias("t")
    ).select("feed", F.col("t.ticker").alias("entity"), "observed_at", F.col("t.score").alias("value"))
    coins = recs.where(F.col("feed") == F.lit(RANKING_FEED)).select(
        "feed",
        F.upper(F.regexp_replace(J.as_text(F.col("rec"), "symbol"), r"^\s+|\s+$", "")).alias("entity"),
        F.col("fetched_at").alias("observed_at"),
        J.number(F.col("rec"), "price").alias("value"),
    )
    both = news.unionByName(coins)
    return both.where(F.col("entity").isNotNull() & F.col("observed_at").isNotNull() & F.col("value").isNotNull()).distinct()
