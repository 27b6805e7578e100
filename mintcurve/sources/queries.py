"""Read-only queries over the raw feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from mintcurve.sources.feed import Feed, validate_documents
from mintcurve.sources.tables import read_table


def validate_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path metadata, validation status and item count of each raw document."""
    return validate_documents(read_table(spark, data_dir, "feed_documents"))


def flatten_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested attribute lists of today's products into a long-format table."""
    return Feed(read_table(spark, data_dir, "feed_documents")).catalog()[
        "product_attributes"
    ]
