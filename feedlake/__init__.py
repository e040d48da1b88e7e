"""feedlake: a Spark-native lake for JSON web feeds.

Requests are fetched on the executors, raw responses are appended to a partitioned store, every
payload gets a verdict instead of stopping a job, and the good ones are parsed into typed records,
profiled, snapshotted and counted, in batch or incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
