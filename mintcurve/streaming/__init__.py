"""Structured Streaming jobs that process all available files and then stop.

Prices can arrive days or weeks late and must never be dropped, so no job uses a watermark. History
is kept in date-partitioned tables rather than in an unbounded state store, and each micro-batch
reads only the partitions it affects. A micro-batch may be replayed after a restart, so every sink
is idempotent.
"""
