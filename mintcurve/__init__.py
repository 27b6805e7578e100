"""Price-history analytics for a trading-card marketplace, on Apache Spark."""

__version__ = "0.1.0"
