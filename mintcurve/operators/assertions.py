"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintcurve.functions.dates import days_between, timestamp_ntz_literal


def check_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null value in ``columns``, with ``column_name`` prepended."""
    any_null = " OR ".join(f"{column} IS NULL" for column in columns)
    null_names_sql = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in columns
    )
    return rows.filter(any_null).selectExpr(
        f"explode(array_compact(array({null_names_sql}))) AS column_name", "*"
    )


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value with its ``row_count``."""
    return check_unique_combination(rows.filter(f"{column} IS NOT NULL"), [column])


def check_unique_combination(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicated combination of values with its ``row_count``. Nulls compare equal."""
    return (
        rows.groupBy(*columns)
        .agg(F.expr("count(*) AS row_count"))
        .filter("row_count > 1")
    )


def check_accepted_values(
    rows: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return each non-null value that is not in ``accepted``, with its ``row_count``."""
    invalid_rows = rows.filter(~F.col(column).isin(*accepted))
    return invalid_rows.groupBy(column).agg(F.expr("count(*) AS row_count"))


def check_relationship(
    child: DataFrame,
    parent: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Return each non-null foreign key missing from ``parent``, with its child ``row_count``.

    Child rows are aggregated before the join, so a skewed key contributes only one row. Each child
    row counts as ``weight`` rows, and ``by`` lists additional grouping columns.
    """
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    row_count = F.expr(f"sum(if({has_key}, {weight}, 0)) AS row_count")
    key_counts = child.groupBy(*columns, *by).agg(row_count).filter("row_count > 0")
    return key_counts.join(
        parent.select(*columns).distinct(), list(columns), "left_anti"
    )


def is_outside(
    column: str, low: float | str, high: float | str, where: str = "true"
) -> Column:
    """Build a predicate for rows that match ``where`` and fall outside the inclusive bounds.

    Each bound is a number or a column name.
    """
    return F.expr(f"({where}) AND {column} NOT BETWEEN {low} AND {high}")


def check_between(
    rows: DataFrame,
    column: str,
    low: float | str,
    high: float | str,
    where: str = "true",
) -> DataFrame:
    """Return the out-of-range rows, as defined by :func:`is_outside`."""
    return rows.filter(is_outside(column, low, high, where))


def check_date_gaps(rows: DataFrame, column: str = "price_date") -> DataFrame:
    """Return each date that follows one or more days missing from the entire table.

    The window is unpartitioned, but processes only one row per calendar day.
    """
    prev_date = F.lag(column).over(Window.orderBy(column))
    return (
        rows.select(column)
        .distinct()
        .select(prev_date.alias("prev_date"), column)
        .withColumn("gap_days", days_between("prev_date", column))
        .filter("gap_days > 1")
    )


def check_freshness(
    rows: DataFrame, column: str, now: datetime, warn_days: int = 2, error_days: int = 5
) -> DataFrame:
    """Return the latest date, its age in hours from midnight, and a pass, warn or error status.

    Unlike the other checks, this always returns one row. An empty table has status ``error``.
    """
    latest = rows.agg(F.max(column).alias("newest_date"))
    age_seconds = F.timestamp_diff(
        "second", F.col("newest_date").cast("timestamp_ntz"), timestamp_ntz_literal(now)
    )
    return latest.withColumn("seconds", age_seconds).selectExpr(
        "newest_date",
        "seconds div 3600 AS age_hours",
        f"""CASE WHEN seconds <= {warn_days} * 86400 THEN 'pass'
                 WHEN seconds <= {error_days} * 86400 THEN 'warn'
                 ELSE 'error' END AS status""",
    )
