"""Reshape attributes between nested, long and wide formats."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_attributes(df: DataFrame, id_column: str, array_column: str) -> DataFrame:
    """Explode an array of structs to one row per element. Null or empty arrays produce no rows."""
    return df.select(id_column, F.inline(array_column))


def pivot_attributes(
    attributes: DataFrame,
    id_column: str,
    name_column: str,
    value_column: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per id. ``columns`` maps attribute names to output column names.

    Unmapped attributes are filtered out at the scan. Duplicate attributes take the maximum value.
    """
    names = F.col(name_column)
    values = F.col(value_column)
    max_values = [
        F.max(F.when(names == old, values)).alias(new) for old, new in columns.items()
    ]
    return attributes.filter(names.isin(*columns)).groupBy(id_column).agg(*max_values)


def unpivot_attributes(*columns: str) -> Column:
    """Return a generator expression with one ``(attribute, attribute_value)`` string row per column."""
    pairs = ", ".join(f"'{column}', string({column})" for column in columns)
    return F.expr(f"stack({len(columns)}, {pairs}) AS (attribute, attribute_value)")
