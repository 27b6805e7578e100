"""Readers and writers for the JSON feed, CSV lookups, and landing and warehouse Parquet tables."""
