"""The landing zone: raw feed and lookup data, stored as Parquet but otherwise unchanged."""

from pyspark.sql import DataFrame, SparkSession

from mintcurve.runtime import tune_partitions_for
from mintcurve.sources.drift import SchemaDriftTable
from mintcurve.sources.schemas import PRICE_COLUMNS, SCHEMAS
from mintcurve.sources.storage import Table
from mintcurve.sources.tables import LazyTables

# The columns of a landed price row that come from the feed.
FEED_PRICE_COLUMNS = (
    "price_date",
    "product_id",
    "group_id",
    "sub_type_name",
    *PRICE_COLUMNS,
)


class Landing:
    """A writable data directory holding snapshot tables and the date-partitioned ``card_prices``.

    Tables that have not been landed here are read from ``fallback``, if provided.
    """

    def __init__(
        self, spark: SparkSession, root: str, fallback: LazyTables | None = None
    ):
        self.spark = spark
        self.root = root
        self.fallback = fallback
        self.prices = SchemaDriftTable(
            spark, f"{root}/card_prices.parquet", SCHEMAS["card_prices"]
        )

    def snapshot(self, name: str) -> Table:
        """Return a catalog or lookup table, which is fully overwritten on each load."""
        return Table(self.spark, f"{self.root}/{name}.parquet", SCHEMAS[name])

    def tables(self) -> LazyTables:
        """Return the current tables. Call again to pick up newly landed data."""
        return LazyTables(self._open)

    def _open(self, name: str) -> DataFrame:
        table = self.prices if name == "card_prices" else self.snapshot(name)
        if table.exists():
            table.require_whole()
            df = table.read()
            if table is self.prices:
                tune_partitions_for(df)
            return df
        if self.fallback is None:
            raise FileNotFoundError(f"{name} has not been landed in {self.root}")
        return self.fallback[name]
