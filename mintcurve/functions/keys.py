"""Natural and surrogate keys for price series.

A series is keyed by *printing* (product and printing type), never by product alone, because
printings of the same card trade at very different prices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRINTING_COLUMNS = ("product_id", "printing_type")
PRINTING_DAY_COLUMNS = (*PRINTING_COLUMNS, "price_date")

KEY_COLUMN = "card_printing_key"
KEY_DAY_COLUMNS = (KEY_COLUMN, "price_date")


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the values joined by ``-``, encoding nulls as ``<null>``."""
    parts = ", ".join(f"coalesce(string({column}), '<null>')" for column in columns)
    return F.expr(f"md5(concat_ws('-', {parts}))")


def printing_key() -> Column:
    """Return the published surrogate key for a printing.

    Plans shuffle the much smaller ``PRINTING_COLUMNS`` pair and derive this key afterwards.
    """
    return surrogate_key(*PRINTING_COLUMNS).alias(KEY_COLUMN)


def pack_key(df: DataFrame) -> DataFrame:
    """Convert the key from an MD5 hex digest to 16 bytes, halving its shuffle size.

    Any other string is prefixed with 17 zero bytes to prevent key collisions.
    """
    is_digest = f"octet_length({KEY_COLUMN}) = 32 AND lower(hex(unhex({KEY_COLUMN}))) = {KEY_COLUMN}"
    padded = f"concat(X'{'00' * 17}', binary(string({KEY_COLUMN})))"
    return df.withColumn(
        KEY_COLUMN, F.expr(f"if({is_digest}, unhex({KEY_COLUMN}), {padded})")
    )


def unpack_key(df: DataFrame) -> DataFrame:
    """Restore the original string key encoded by :func:`pack_key`."""
    key_expr = f"if(length({KEY_COLUMN}) = 16, lower(hex({KEY_COLUMN})), string(substr({KEY_COLUMN}, 18)))"
    return df.withColumn(KEY_COLUMN, F.expr(key_expr))
