"""Batch jobs that ingest the feed, build the warehouse and keep it up to date.

Every job is idempotent: rerunning it, even after a partial run, neither loses nor duplicates rows.
"""
