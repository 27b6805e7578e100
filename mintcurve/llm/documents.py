"""Helpers for building document keys, filtering documents by key and checkpointing results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintcurve.runtime import checkpointed

KEY_TYPE = "struct<anonymous: boolean, doc_id: bigint, text_hash: bigint>"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_key() -> Column:
    """Build a non-null composite ``key`` that distinguishes rows even with null or duplicate ids.

    Rows share a key only if both id and text are equal. Keys sort by id, with null ids last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        document_id(),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    ).alias("key")


def deduplicate_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``key`` in ``keys``.

    Ties are broken by sorting on the remaining columns cast to string and keeping the first row.
    The cast makes maps and variants orderable too.
    """
    tiebreaker = F.col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    deduplicated = (
        _wrap_in_struct(docs)
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
    )
    # A semi-join would be pushed below the window, shuffling the texts for both operations.
    return deduplicated.join(keys.select("key").distinct(), "key").select("row.*")


def drop_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``keys``."""
    return (
        _wrap_in_struct(docs)
        .join(keys.select("key"), "key", "left_anti")
        .select("row.*")
    )


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return checkpointed(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside its ``key`` to avoid column name collisions."""
    return docs.select(
        document_key().cast(KEY_TYPE).alias("key"), F.struct("*").alias("row")
    )
