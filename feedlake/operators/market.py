"""The market as a whole: venue rankings, a coin index beside the news mood, and coins that move together."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import json as J
from feedlake.operators.coins import RANKING_FEED, coin_daily_prices, coin_daily_trend, coin_records
from feedlake.operators.payloads import day_snapshots
from feedlake.sources.specs import Specs, as_specs

BLOCK = 512  # coins whose returns are compared as one matrix


def venue_rankings(requests: DataFrame, responses: DataFrame, specs: Specs | DataFrame, feed: str = RANKING_FEED) -> DataFrame:
    """Each venue's coin ranking of a day, put together from the pages that were requested for it.

    A coin on several pages takes its rank and price from the newest one (ties: the greatest body, then its
    first place there). ``pages`` counts the pages holding it; ``complete`` tells whether all pages that were
    requested for the venue and day have a good response.
    """
    spec_map = as_specs(specs)
    asked = requests.where(F.col("feed") == feed).select(F.col("params")["venue"].alias("venue"), "request_key", "run_date").where("venue is not null").distinct()
    snaps = day_snapshots(responses.where(F.col("feed") == feed), spec_map)
    pages = asked.join(snaps, ["request_key", "run_date"], "left")
    day = Window.partitionBy("venue", "run_date")
    newest = day.orderBy(F.desc("fetched_at"), F.desc("body"))
    pages = pages.withColumn("complete", F.count("fetched_at").over(day) == F.count("*").over(day)).withColumn("age", F.row_number().over(newest))
    coins = coin_records(pages.where("fetched_at is not null"), spec_map, ("venue", "run_date", "complete", "age", "request_key"))
    fields = F.struct(J.integer(F.col("rec"), "rank", dtype="int").alias("rank"), J.number(F.col("rec"), "price", dtype="decimal(38,18)").alias("price"))
    found = coins.groupBy("venue", "run_date", "id").agg(
        F.min_by(fields, F.struct("age", "pos")).alias("coin"), F.count_distinct("request_key").alias("pages"), F.first("complete").alias("complete")
    )
    return found.select("venue", "run_date", "id", "coin.rank", "coin.price", "pages", "complete")


def market_trend(day_records: DataFrame, articles: DataFrame) -> DataFrame:
    """One row per day: a coin index that starts at 100, and the number and mood of the day's articles.

    From one day with coins to the next, the index moves by the price changes of the coins priced on both,
    weighted by their market value on the earlier one. Means run over seven calendar days.
    """
    cap = F.max(J.integer(F.col("rec"), "market_cap", dtype="decimal(38,0)")).alias("cap")
    day_records = day_records.select("id", "run_date", "rec")
    caps = day_records.groupBy("id", "run_date").agg(cap)
    priced = coin_daily_prices(day_records).where("avg_price > 0").join(caps, ["id", "run_date"]).select("id", F.col("run_date").alias("day"), F.col("avg_price").alias("price"), "cap")
    coin = Window.partitionBy("id").orderBy("day")
    steps = priced.select("day", "price", *(F.lag(c).over(coin).alias(f"last_{c}") for c in ("day", "price", "cap")))
    # One row per day from here on.
    dates = Window.orderBy("day")
    days = priced.groupBy("day").agg(F.count("*").alias("coins")).withColumn("previous", F.lag("day").over(dates))
    both = steps.join(days.select("day", "previous"), "day").where("last_day = previous and last_cap > 0")
    weight = F.col("last_cap").cast("double")
    moves = both.groupBy("day").agg((F.sum(weight * F.col("price") / F.col("last_price")) / F.sum(weight)).alias("move"))
    index = days.join(moves, "day", "left").select("day", "coins", (100 * F.product(F.coalesce("move", F.lit(1.0))).over(dates)).alias("index_level"))
    mood = articles.where("published is not null").groupBy(F.to_date("published").alias("day")).agg(F.count("*").alias("articles"), F.avg("overall_score").alias("avg_score"))
    week = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    both = index.join(mood, "day", "full")
    return both.select(
        "day", F.coalesce("coins", F.lit(0)).alias("coins"), "index_level", F.avg("index_level").over(week).alias("index_ma7"),
        F.coalesce("articles", F.lit(0)).alias("articles"), "avg_score", F.avg("avg_score").over(week).alias("score_ma7"),
    )


def _correlations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Pearson correlation of each row of ``x`` with the same row of ``y`` over the days both have; null when
    one of them doesn't change there."""
    both = ~(np.isnan(x) | np.isnan(y))
    x, y = np.where(both, x, np.nan), np.where(both, y, np.nan)
    still = (np.nanmin(x, 1) == np.nanmax(x, 1)) | (np.nanmin(y, 1) == np.nanmax(y, 1))
    x, y = x - np.nanmean(x, 1, keepdims=True), y - np.nanmean(y, 1, keepdims=True)
    spread = np.sqrt(np.nansum(x * x, 1)) * np.sqrt(np.nansum(y * y, 1))
    return np.where(still | (spread == 0), np.nan, np.nansum(x * y, 1) / np.where(spread == 0, 1, spread))


def nearest_movers(x: np.ndarray, y: np.ndarray, least_days: int, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(row of x, row of y, correlation, days)`` of at least the ``top`` rows of ``y`` closest to each row of ``x``.

    Matrix products give the sums over common days for all pairs at once. Pairs that reach a row's best ones
    within rounding are then computed again one by one.
    """
    mx, my = ~np.isnan(x), ~np.isnan(y)

    def plain(v: np.ndarray, m: np.ndarray) -> np.ndarray:
        # Shifting and scaling a row leaves correlations alone and keeps the sums exact enough.
        v = v - np.nanmean(np.where(m.any(1, keepdims=True), v, 0), 1, keepdims=True)
        return np.where(m, v / np.maximum(np.nanmax(np.abs(np.where(m, v, 0)), 1, keepdims=True), 1e-300), 0)

    px, py, mx, my = plain(x, mx), plain(y, my), mx.astype(float), my.astype(float)
    days = mx @ my.T
    sx, sy = px @ my.T, mx @ py.T
    vx, vy = days * (px * px @ my.T) - sx * sx, days * (mx @ (py * py).T) - sy * sy
    with np.errstate(all="ignore"):
        close = (days * (px @ py.T) - sx * sy) / np.sqrt(vx * vy)
    usable = days >= least_days
    # Where a row hardly changes, the sums say nothing: such pairs are all computed again.
    unsure = usable & ~((vx > 1e-6) & (vy > 1e-6))
    close[~usable | unsure] = -np.inf
    bar = np.partition(close, -top, 1)[:, -top] if close.shape[1] > top else np.full(len(close), -np.inf)
    a, b = np.nonzero(unsure | (usable & (close >= bar[:, None] - 1e-7)))
    exact = _correlations(x[a], y[b]) if len(a) else np.zeros(0)
    good = ~np.isnan(exact)
    return a[good], b[good], exact[good], days[a[good], b[good]].astype(np.int64)


def coin_comovement(trend: DataFrame, least_days: int = 20, top: int = 5) -> DataFrame:
    """``(id, rank, partner, correlation, days)``: for each coin, the ``top`` coins whose daily changes in
    percent correlate most with its own, over at least ``least_days`` common days.

    Coins are dealt into blocks. Each pair of blocks is compared in one task as a product of two matrices,
    which keeps the best partners only, so no table of all pairs is ever written.
    """
    daily = trend.where((F.col("prev_date") == F.date_sub("run_date", 1)) & F.col("change_pct").isNotNull() & (F.abs("change_pct") < math.inf))
    coins = daily.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct(F.unix_date("run_date"), "change_pct"))).alias("moves")).where(F.size("moves") >= least_days).checkpoint()
    size = coins.agg(F.count("*").alias("n"), F.min(F.array_min(F.map_keys("moves"))).alias("first"), F.max(F.array_max(F.map_keys("moves"))).alias("last")).first()
    blocks = size.n // BLOCK + 1
    first, span = size.first or 0, (size.last or 0) - (size.first or 0) + 1
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    dealt = coins.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.select("id", "moves", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        grid = np.full((len(batch), span), np.nan)
        for row, moves in enumerate(batch["moves"]):
            pairs = moves.items() if isinstance(moves, dict) else moves
            for day, change in pairs:
                grid[row, day - first] = change
        ids, low = batch["id"].to_numpy(object), (batch["own"] == batch["a"]).to_numpy()
        sides = [(low, low)] if batch["a"].iloc[0] == batch["b"].iloc[0] else [(low, ~low), (~low, low)]
        parts = []
        for left, right in sides:
            if left.any() and right.any():
                a, b, correlation, days = nearest_movers(grid[left], grid[right], least_days, top + 1)
                parts.append(pd.DataFrame({"id": ids[left][a], "partner": ids[right][b], "correlation": correlation, "days": days}))
        found = pd.concat(parts) if parts else pd.DataFrame(columns=["id", "partner", "correlation", "days"])
        return found[found["id"] != found["partner"]]

    found = dealt.groupBy("a", "b").applyInPandas(compare, "id string, partner string, correlation double, days bigint")
    order = Window.partitionBy("id").orderBy(F.round("correlation", 9).desc(), "partner")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("id", "rank", "partner", "correlation", "days")
