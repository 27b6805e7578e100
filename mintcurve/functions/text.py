"""Strict parsing and normalization of catalog text fields."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept a bare year or a date followed by arbitrary text.
_ISO_TIMESTAMP = (
    r"\A\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?=(?:Z|[+-]\d{2}(?::?\d{2})?)?\z)|\z)"
)
_INTEGER_PATTERN = r"(?U)\A\s*([+-]?[0-9]+)\s*\z"


def parse_iso_timestamp(column: str) -> Column:
    """Parse an ISO date or timestamp, ignoring any time zone offset. Return null if invalid."""
    return F.regexp_extract(column, _ISO_TIMESTAMP, 0).try_cast("timestamp_ntz")


def parse_integer(column: str) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding whitespace; null if invalid."""
    return F.regexp_extract(column, _INTEGER_PATTERN, 1).try_cast("int")


def normalize_text(column: str | Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Other letters are unchanged."""
    return F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase)


def set_code(column: str) -> Column:
    """Normalize a set code for use as a catalog join key. Return null if the result is empty."""
    return F.nullif(normalize_text(column), F.lit(""))


def collector_number(column: str) -> Column:
    """Normalize a card number for use as a catalog join key: ``' 007A/120'`` becomes ``'7a'``."""
    number = F.ltrim(normalize_text(F.substring_index(column, "/", 1)), F.lit("0"))
    return F.nullif(number, F.lit(""))
