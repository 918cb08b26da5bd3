"""tickerpulse: Spark jobs that measure what social posts say about listed companies.

The package turns a company listing and a topic of JSON posts into a watchlist,
cleaned and sentiment-scored mention rows, a partitioned mention table and the
reports read from it (leaderboards, volume series, sketches, data-quality checks).
Every step is a ``DataFrame -> DataFrame`` transform built from Spark SQL
functions, shared by the batch jobs in :mod:`tickerpulse.plans` and the
Structured Streaming jobs in :mod:`tickerpulse.streaming`.
"""

__version__ = "0.1.0"
