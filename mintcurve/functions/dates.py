"""Date expressions that are independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_between(start: str, end: str) -> Column:
    """Count calendar days from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.expr(f"bigint(datediff({end}, {start}))")


def month_start(column: str = "price_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month").alias("month_start")


def week_start(column: str = "price_date") -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(column, "week").alias("week_start")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal without a time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def bucket_start(days: str, edges: Sequence[int]) -> Column:
    """Return the largest bucket edge <= ``days``, or null if none. ``edges`` must be ascending."""
    branches = " ".join(
        f"WHEN {days} >= {edge} THEN {edge}" for edge in reversed(edges)
    )
    return F.expr(f"CASE {branches} END")


def is_in_dates(column: str, dates: Sequence[date]) -> Column:
    """Build an ``IN`` predicate on ``dates`` that supports partition pruning."""
    if not dates:
        return F.lit(False)
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"{column} IN ({literals})")
