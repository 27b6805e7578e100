"""Streaming ingestion of archived price documents into the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintcurve.runtime import cached
from mintcurve.sources.feed import CARD_CATEGORY, Feed, read_prices
from mintcurve.sources.landing import Landing
from mintcurve.sources.storage import BatchPartitionedTable
from mintcurve.streaming.batches import for_each_batch


class FeedLanding:
    """Ingests each archived document exactly once and quarantines unreadable ones.

    A stream cannot wait for a day to be complete, so a day's readable documents are ingested even
    if others are malformed. Date partitions are subpartitioned by micro-batch, so batch jobs cannot
    write prices under the same ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, category: int = CARD_CATEGORY):
        self.root = root
        self.category = category
        price_table = Landing(spark, root).prices
        self.prices = BatchPartitionedTable(spark, price_table.path, price_table.schema)
        self.unreadable = BatchPartitionedTable(
            spark,
            f"{root}/unreadable.parquet",
            "doc_path string, body string, price_date date",
        )

    def run(self, documents: DataFrame) -> None:
        for_each_batch(documents, f"{self.root}/checkpoint", self._take_in)

    def _take_in(self, documents: DataFrame, batch_id: int) -> None:
        pages = Feed(documents, self.category).archive_price_pages()
        pages = pages.withColumn(
            "body", F.when(F.col("problem").isNotNull(), F.col("body"))
        )
        with cached(read_prices(pages, "doc_path", "body")) as items:
            self.prices.add_batch(items.filter("problem IS NULL"), batch_id)
            self.unreadable.add_batch(items.filter("problem IS NOT NULL"), batch_id)
