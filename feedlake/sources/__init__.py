"""Where data comes from: feed specs, JSON files, the raw zone and the executor-side fetcher."""
