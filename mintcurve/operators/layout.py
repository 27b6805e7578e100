"""Partitioning strategies that let several steps share a shuffle. Layout never affects results."""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintcurve.runtime import (
    cached,
    checkpointed,
    enable_shuffle_cleanup,
    create_local_df,
)

# Approximate row count at which a key is skewed, and the equivalent count in the key sample.
_CROWD_ROWS, _SIGHTINGS = 100_000, 20

# Approximate minimum and maximum rows per date range partition.
_LEAST_RANGE_ROWS = 25_000
_MOST_RANGE_ROWS = 500_000

# Below this average row count per file, reading small files costs more than a one-time shuffle.
_LEAST_FILE_ROWS = 10_000

# Maximum size of the duplicate-key bitmap in 64-bit words, regardless of the number of duplicates.
_BITMAP_WORDS = 2**20


def is_skewed(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key has enough rows to cause a straggler task."""
    return (
        not _sample_keys(df, keys)
        .groupBy(*keys)
        .count()
        .filter(f"count >= {_SIGHTINGS}")
        .isEmpty()
    )


def _sample_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).sample(fraction=_SIGHTINGS / _CROWD_ROWS, seed=0)


def repartition_unskewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that aggregations and windows within a key share one shuffle.

    Skewed input is returned unchanged, so the next aggregation can reduce it map-side.
    """
    return df if is_skewed(df, keys) else df.repartition(*keys)


def range_partition_with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    number: str,
    rows_per_day: Mapping[date, int] | None = None,
) -> DataFrame:
    """Range partition by ``keys`` and add a 1-based row number per key, named by ``number``.

    Spark needs an extra pass to find the range boundaries. If the first key is a date, pass
    approximate counts in ``rows_per_day`` to derive the boundaries from those instead.
    """
    if rows_per_day is None:
        key_window = Window.partitionBy(*keys).orderBy(*keys)
        return df.repartitionByRange(*keys).withColumn(
            number, F.row_number().over(key_window)
        )
    key_window = Window.partitionBy(*keys, "_task").orderBy(*keys)
    partitioned = _repartition_by_day_size(df, keys, rows_per_day)
    return partitioned.withColumn(number, F.row_number().over(key_window)).drop("_task")


def _repartition_by_day_size(
    df: DataFrame, keys: Sequence[str], rows_per_day: Mapping[date, int]
) -> DataFrame:
    """Repartition into equal-sized date ranges by cumulative row count, with the id in ``_task``.

    A hash of the keys gives a row's offset within its date. A date with no row count is hashed to
    a single partition.
    """
    spark, date_column = df.sparkSession, keys[0]
    days = sorted(rows_per_day)
    row_counts = [rows_per_day[day] for day in days]
    target_rows = sum(row_counts) // (2 * spark.sparkContext.defaultParallelism)
    rows_per_partition = min(max(target_rows, _LEAST_RANGE_ROWS), _MOST_RANGE_ROWS)
    num_partitions = max(math.ceil(sum(row_counts) / rows_per_partition), 1)

    schema = "_day date, _start bigint, _size bigint"
    day_offsets = create_local_df(
        spark, zip(days, accumulate(row_counts, initial=0), row_counts), schema
    )
    row_offset = F.col("_start") + F.pmod(F.xxhash64(*keys), "_size")
    partition_id = F.coalesce(
        F.floor(row_offset / rows_per_partition),
        F.pmod(F.hash(date_column), F.lit(num_partitions)),
    )
    # Spark builds a much smaller broadcast hash table for integer keys than for dates.
    return (
        df.join(
            F.broadcast(day_offsets),
            F.unix_date(date_column) == F.unix_date("_day"),
            "left",
        )
        .select(*df.columns, partition_id.cast("int").alias("_task"))
        .repartitionById(num_partitions, "_task")
    )


def deduplicate_by_range(
    df: DataFrame, keys: Sequence[str], rows_per_day: Mapping[date, int] | None = None
) -> DataFrame:
    """Keep one complete row per key, range partitioned by ``keys``.

    This takes one shuffle. Skewed input is deduplicated map-side first, which takes a second.
    """
    if is_skewed(df, keys):
        return df.dropDuplicates(list(keys)).repartitionByRange(*keys)
    return (
        range_partition_with_row_number(df, keys, "_copy", rows_per_day)
        .filter("_copy = 1")
        .drop("_copy")
    )


def deduplicate_by_date_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run :func:`deduplicate_by_range` with one fewer pass. The first key must be a date.

    The sample used by :func:`is_skewed` is cached and reused to estimate the rows per date.
    """
    with cached(_sample_keys(df, keys)) as key_sample:
        sample_counts = (
            key_sample.dropna(subset=keys[0]).groupBy(keys[0]).count().collect()
        )
        rows_per_day = {
            day: count * _CROWD_ROWS // _SIGHTINGS for day, count in sample_counts
        }
        return deduplicate_by_range(df, keys, rows_per_day)


def deduplicate_with_minimal_shuffle(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one complete row per key, shuffling full rows only if they may be duplicates.

    The call eagerly shuffles just the keys and records the hashes of duplicates in a bitmap. Rows
    that match the bitmap are deduplicated on their actual keys and rebalanced by the first key.
    This takes three passes, so use it for input that can be read without a shuffle.
    """
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(64 * _BITMAP_WORDS))
    bitmap_position = {
        "_word": F.shiftright(bit_index, 6),
        "_bit": (bit_index % 64).cast("int"),
    }
    duplicate_keys = (
        df.groupBy(*keys).count().filter("count > 1").withColumns(bitmap_position)
    )
    bitmask = F.expr("bit_or(shiftleft(1L, _bit)) AS _marks")
    with enable_shuffle_cleanup(df.sparkSession):
        bitmap = checkpointed(duplicate_keys.groupBy("_word").agg(bitmask))

    joined = df.withColumns(bitmap_position).join(F.broadcast(bitmap), "_word", "left")
    is_possible_duplicate = F.expr("getbit(coalesce(_marks, 0), _bit) = 1")
    unique = joined.filter(~is_possible_duplicate).select(df.columns)
    deduplicated = (
        joined.filter(is_possible_duplicate)
        .select(df.columns)
        .dropDuplicates(list(keys))
    )
    return unique.union(deduplicated.hint("rebalance", keys[0]))


def is_clustered(df: DataFrame, column: str) -> bool:
    """Return whether a write partitioned by ``column`` would avoid small files without a shuffle.

    The check scans the column, so use it for data read from storage rather than computed.
    """
    file_groups = df.select(F.spark_partition_id().alias("task"), column).groupBy(
        "task", column
    )
    return (file_groups.count().agg(F.avg("count")).first()[0] or 0) >= _LEAST_FILE_ROWS
