"""Market analysis queries over the tables in a data directory.

Queries that depend only on the marts take a ``source``, which can also be a stored warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from mintcurve.analyses import registry
from mintcurve.plans.models import Marts, filter_analysis_rows, open_marts, read_models


def enrich_printings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all printings, adding artist, subtypes and legality where the registry matches."""
    models = read_models(spark, data_dir)
    return registry.enrich_printings(models.printing_dimension, models["card_registry"])


def registry_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each set's share of products that fail to match the registry against a threshold."""
    models = read_models(spark, data_dir)
    return registry.registry_match_report(
        models.printing_dimension, models["card_registry"]
    )
