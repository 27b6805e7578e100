"""Read the input tables by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mintcurve.runtime import tune_partitions_for
from mintcurve.sources.schemas import SCHEMAS


class LazyTables:
    """Named DataFrames that are loaded on first access, so a job opens only the tables it uses."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> LazyTables:
        """Return a view of these tables with ``overrides`` replacing those of the same name."""
        return LazyTables(
            lambda name: overrides[name] if name in overrides else self[name]
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet`` with its declared schema.

    Reading ``card_prices`` also tunes the session's partitioning to the size of that table.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    if name == "card_prices":
        tune_partitions_for(df)
    return df


def read_tables(spark: SparkSession, data_dir: str) -> LazyTables:
    """Return the tables in ``data_dir``, loaded lazily."""
    return LazyTables(lambda name: read_table(spark, data_dir, name))
