"""Lazy query plans for the warehouse relations: staging, catalog, dimension, fact and metrics."""
