"""Feed specs: one row per feed saying where its records sit and how requests authenticate.

The spec table is configuration, one row per feed, so it is small by construction. It is read to the
driver once, behind a size check, and turned into literal column expressions (variant paths must be
literals), which avoids joining it to every response row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# A spec table is configuration; refuse anything that is clearly data instead.
MAX_FEEDS = 10_000


@dataclass(frozen=True)
class FeedSpec:
    feed: str
    record_path: str = "$"
    lines: bool = False
    require_array: bool = False
    key_field: str | None = None
    second_field: str | None = None
    base_url: str | None = None
    auth_mode: str = "none"
    auth_name: str | None = None
    secret_env: str | None = None
    retries: int = 1
    poll_minutes: int = 1440


Specs = Mapping[str, FeedSpec]

# The public market-data endpoints that feeds of these three kinds usually come from: a news feed with
# sentiment scores, a ranking of coins and a catalog of coins. Pass them to the request plan as they are,
# or use ``dataclasses.replace`` to point one at another endpoint or credential variable.
VENDOR_FEEDS: Specs = {
    "news_sentiment": FeedSpec(
        "news_sentiment", "$.feed", require_array=True, key_field="overall_sentiment_label", second_field="source",
        base_url="https://www.alphavantage.co/query?function=NEWS_SENTIMENT", auth_mode="query", auth_name="apikey", secret_env="NEWS_API_KEY",
    ),
    "coin_ranking": FeedSpec(
        "coin_ranking", "$.data.coins", require_array=True, key_field="tier", second_field="symbol",
        base_url="https://api.coinranking.com/v2/coins", auth_mode="header", auth_name="x-access-token", secret_env="COIN_RANKING_TOKEN",
    ),
    "coin_list": FeedSpec("coin_list", "$", require_array=True, key_field="symbol", second_field="id", base_url="https://pro-api.coingecko.com/api/v3/coins/list"),
}


def load_specs(feed_specs: DataFrame) -> dict[str, FeedSpec]:
    """Read a ``feed_specs`` table into ``{feed: FeedSpec}``, refusing more than ``MAX_FEEDS`` rows."""
    fields = set(FeedSpec.__dataclass_fields__)
    cols = [c for c in feed_specs.columns if c in fields]
    rows = feed_specs.select(*cols).limit(MAX_FEEDS + 1).collect()
    if len(rows) > MAX_FEEDS:
        raise ValueError(f"feed_specs holds more than {MAX_FEEDS} rows; it must be one row per feed")
    specs: dict[str, FeedSpec] = {}
    for row in rows:
        values = {k: v for k, v in row.asDict().items() if v is not None}
        spec = FeedSpec(**values)
        if spec.feed in specs:
            raise ValueError(f"feed {spec.feed!r} appears twice in feed_specs")
        specs[spec.feed] = spec
    return specs


def as_specs(specs: Specs | DataFrame) -> dict[str, FeedSpec]:
    """Accept either a loaded mapping or the spec table itself."""
    if isinstance(specs, DataFrame):
        return load_specs(specs)
    return dict(specs)
