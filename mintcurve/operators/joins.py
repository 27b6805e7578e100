"""Skew-tolerant joins between a large table and a lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintcurve.runtime import checkpointed, estimate_input_bytes


def is_broadcastable(lookup: DataFrame) -> bool:
    """Whether all inputs of a lookup together are under ``spark.sql.autoBroadcastJoinThreshold``.

    Spark estimates a join at the product of its sides. It would therefore shuffle the largest
    table to meet a small lookup, only because that lookup was itself assembled by joins. For
    many-to-one joins the sum of the inputs is the fair figure. An unknown size counts as large.
    """
    return (
        estimate_input_bytes(lookup)
        <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def project_lookup(lookup: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, checkpointing a large lookup so the projection gets its own size estimate."""
    projected = lookup.select(*columns)
    return (
        projected
        if is_broadcastable(projected)
        else checkpointed(projected.orderBy(*columns))
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, broadcasting the lookup if it :func:`is_broadcastable` and shuffling if not.

    Adaptive query execution splits a skewed key across tasks, but only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. A lookup grouped by
    the keys breaks the first condition, and a later aggregation by them breaks the second. Adding
    their hash as an extra join key gives the join its own partitioning, which satisfies both.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    key_hash = F.xxhash64(*keys)
    hashed_df, hashed_lookup = (
        side.withColumn("_route", key_hash) for side in (df, lookup)
    )
    return hashed_df.join(hashed_lookup, [*keys, "_route"], how).drop("_route")


def join_days(
    left: DataFrame, right: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Left join on ``key`` and ``date_column``. ``right`` must be unique on that pair.

    A regular join would spread a series across partitions. A union and window keep it co-located
    and sorted, so long keys compress well in shuffles and files, and a later join on ``key`` needs
    no shuffle.
    """
    value_columns = right.drop(key, date_column).columns
    packed_right = right.filter(f"{key} IS NOT NULL").select(
        key, date_column, F.struct(date_column, *value_columns).alias("_other")
    )
    window_spec = f"PARTITION BY {key} ORDER BY {date_column}, _other IS NULL ROWS UNBOUNDED PRECEDING"
    return (
        left.unionByName(packed_right, allowMissingColumns=True)
        .selectExpr("*", f"last(_other, true) OVER ({window_spec}) AS _latest")
        .filter("_other IS NULL")
        .selectExpr(
            *left.columns,
            *[
                f"if(_latest.{date_column} = {date_column}, _latest.{name}, NULL) AS {name}"
                for name in value_columns
            ],
        )
    )
