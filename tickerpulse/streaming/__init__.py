"""Structured Streaming jobs: enrichment, deduplication, windows, state, the live leaderboard.

Every job takes its source as a streaming DataFrame (Kafka in production, a
folder of captured records in tests), keeps its progress in a checkpoint
folder, and writes through an idempotent sink -- either Spark's exactly-once
file sink or ``foreachBatch`` writes keyed by the micro-batch id, which a
replayed batch overwrites instead of repeating.
"""
