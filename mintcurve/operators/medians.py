"""Exact medians for groups of any size, computed in one pass over the input.

Spark's built-in ``median`` holds all of a group's values in one task's memory. Here each group is
aggregated map-side to a count per value, and a running sum over those counts locates the median.

That is enough for integer cents, whose cardinality stops growing with the data. *Continuous*
values such as ratios rarely repeat, so their counts are further aggregated into narrow bands.
Only the one or two bands that contain the median enter the running sum as individual values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintcurve.runtime import checkpointed

# Bands are logarithmic bins. This many per doubling gives each a relative width of about 0.02%.
_BANDS_PER_DOUBLING = 4096

# True if the `_rows` rows starting at offset `_before` include a middle row of the `_total` rows.
_CONTAINS_MEDIAN = (
    "_rows > 0 AND _total >= 2 * _before AND _total <= 2 * (_before + _rows)"
)


def aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, str],
    sums: Mapping[str, str] | None = None,
    distinct: Mapping[str, Sequence[str]] | None = None,
    weight: str = "1",
    continuous: bool = False,
) -> DataFrame:
    """Group by ``keys`` and return the named ``sums``, ``distinct`` counts and ``medians``, in order.

    ``medians`` and ``sums`` hold SQL expressions; ``distinct`` holds the columns whose distinct
    combinations are counted. Medians ignore nulls, require finite values, average the two middle
    values of an even count, and use ``weight`` as a frequency weight. With ``continuous``, the
    value counts are read twice, so they are eagerly checkpointed.
    """
    sums, distinct = sums or {}, distinct or {}
    total_columns = [*sums, *distinct]
    counts = _value_counts(df, keys, list(medians.values()), sums, distinct, weight)
    if continuous:
        counts = _collapse_outer_bands(checkpointed(counts), keys, total_columns)

    median_exprs = [
        f"avg(_value) FILTER (WHERE _measure = {index} AND {_CONTAINS_MEDIAN}) AS {name}"
        for index, name in enumerate(medians)
    ]
    running_counts = _with_running_counts(counts.repartition(*keys), keys, "_value")
    return _aggregate(
        running_counts, keys, _sum_expressions(total_columns) + median_exprs
    )


def median_of_sorted(array: str) -> Column:
    """Return the median of a sorted array, or null if it is empty. Use only for small groups."""
    lower = f"(size({array}) - 1) div 2"
    upper = f"size({array}) div 2"
    return F.expr(f"(get({array}, int({lower})) + get({array}, int({upper}))) / 2")


def _value_counts(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    sums: Mapping[str, str],
    distinct: Mapping[str, Sequence[str]],
    weight: str,
) -> DataFrame:
    """Count ``_rows`` per group, ``_measure`` and ``_value``, along with partial totals.

    Each measure and each distinct count is one grouping set of the same aggregation.
    """
    values = {f"_value_{index}": measure for index, measure in enumerate(measures)}
    grouping_sets = [[value] for value in values] + [
        list(columns) for columns in distinct.values()
    ]
    grouping_columns = list(
        dict.fromkeys(column for columns in grouping_sets for column in columns)
    )
    when_clauses = " ".join(
        f"WHEN {' AND '.join(f'grouping({c}) = {int(c not in columns)}' for c in grouping_columns)} THEN {n}"
        for n, columns in enumerate(grouping_sets)
    )
    counts = (
        df.selectExpr(
            "*", *[f"{measure} AS {name}" for name, measure in values.items()]
        )
        .groupingSets(
            [[*keys, *columns] for columns in grouping_sets], *keys, *grouping_columns
        )
        .agg(
            F.expr(f"CASE {when_clauses} END AS _measure"),
            F.expr(f"sum({weight}) AS _weight"),
            *[F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()],
        )
        .selectExpr(
            *keys,
            "_measure",
            f"double(coalesce({', '.join(values)})) AS _value",
            "nvl2(_value, _weight, 0) AS _rows",
            *[f"if(_measure = 0, {name}, NULL) AS {name}" for name in sums],
            *[
                f"int(_measure = {n}) AS {name}"
                for n, name in enumerate(distinct, len(values))
            ],
        )
    )
    if not distinct:
        return counts
    # Count the distinct combinations now, while they are still spread across all partitions.
    return _aggregate(
        counts,
        [*keys, "_measure", "_value"],
        _sum_expressions(["_rows", *sums, *distinct]),
    )


def _collapse_outer_bands(
    counts: DataFrame, keys: Sequence[str], total_columns: Sequence[str]
) -> DataFrame:
    """Aggregate the counts of each band that does not contain the median into a single row."""
    # The smallest positive double is 2^-1074, so the shifted log is positive and preserves order.
    band = f"floor(sign(_value) * (log2(abs(_value)) + 1075) * {_BANDS_PER_DOUBLING})"
    counts = counts.selectExpr("*", f"coalesce({band}, 0) AS _band")
    band_keys = [*keys, "_measure", "_band"]
    bands = _aggregate(
        counts,
        band_keys,
        ["min(_value) AS _value", *_sum_expressions(["_rows", *total_columns])],
    )
    bands = _with_running_counts(bands, keys, "_band")

    same_band = F.expr(
        " AND ".join(f"counts.{key} <=> middle.{key}" for key in band_keys)
    )
    median_bands = bands.filter(_CONTAINS_MEDIAN).alias("middle")
    outer_bands = bands.filter(f"NOT ({_CONTAINS_MEDIAN})").drop("_before", "_total")
    return (
        counts.alias("counts")
        .join(median_bands, same_band, "left_semi")
        .unionByName(outer_bands)
    )


def _with_running_counts(
    counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    window_prefix = (
        f"PARTITION BY {', '.join(keys)}, _measure ORDER BY {order_by} ROWS BETWEEN"
    )
    return counts.selectExpr(
        "*",
        f"sum(_rows) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW) - _rows AS _before",
        f"sum(_rows) OVER ({window_prefix} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _total",
    )


def _sum_expressions(columns: Sequence[str]) -> list[str]:
    return [f"sum({column}) AS {column}" for column in columns]


def _aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(*map(F.expr, aggregates))
