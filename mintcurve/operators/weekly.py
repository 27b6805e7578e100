"""Pack daily series into one row per week for cheaper shuffles and joins.

Packing is an aggregation with one array element per day of the week. It deduplicates days before
the shuffle, however many duplicates there are, and leaves up to seven times fewer rows for every
downstream hash table, join and sort. Unpacking restores the daily rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WEEKDAYS = range(7)


def pack_weeks(
    df: DataFrame,
    key: Sequence[str],
    date_column: str,
    value_columns: Sequence[str],
    agg_func: str = "first",
) -> DataFrame:
    """Aggregate to one row per key and week, with each value column as an array indexed by weekday.

    ``week_start`` is the Monday, and ``weekdays`` is a bitmask of the days present. If a key has
    duplicate rows for a day, one complete row is kept, unless ``agg_func`` names another aggregate
    to apply to each column.
    """

    def build_weekday_aggs(column: str) -> str:
        return ", ".join(
            f"{agg_func}({column}) FILTER (WHERE _weekday = {day})" for day in _WEEKDAYS
        )

    # The Unix epoch was a Thursday, so adding 3 makes Monday day 0.
    return (
        df.selectExpr("*", f"pmod(unix_date({date_column}) + 3, 7) AS _weekday")
        .groupBy(*key, F.expr(f"date_sub({date_column}, _weekday) AS week_start"))
        .agg(
            F.expr("bit_or(shiftleft(1, _weekday)) AS weekdays"),
            *[
                F.expr(f"array({build_weekday_aggs(column)}) AS {column}")
                for column in value_columns
            ],
        )
    )


def repartition_by_series(
    weeks: DataFrame, key: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition by series key so that windows over the daily rows need a sort but no shuffle.

    Spark would coalesce partitions by the compressed size of the packed weeks, a poor estimate of
    their unpacked size. An explicit ``num_partitions`` is honored regardless of session settings.
    """
    return (
        weeks.repartition(num_partitions, *key)
        if num_partitions
        else weeks.repartition(*key)
    )


def unpack_weeks(
    weeks: DataFrame, date_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Explode :func:`pack_weeks` output to one row per original day. Other columns are repeated."""
    excluded_columns = ", ".join(["week_start", "_weekday", "weekdays", *value_columns])
    return (
        weeks.selectExpr("*", f"explode(array{tuple(_WEEKDAYS)}) AS _weekday")
        .filter("getbit(weekdays, _weekday) = 1")
        .selectExpr(
            f"* EXCEPT ({excluded_columns})",
            f"date_add(week_start, _weekday) AS {date_column}",
            *[f"{column}[_weekday] AS {column}" for column in value_columns],
        )
    )
