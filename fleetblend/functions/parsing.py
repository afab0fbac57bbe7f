"""Strict parsers for string columns. Each returns null for invalid input.

Spark's built-in casts are lenient (they accept ``2024``, ``1d`` or ``Infinity``), so values are
validated with a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, regexp_extract, trim, when

_ID = r"\A([0-9]+)(?:\.0)?\z"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_UTC_OFFSET = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7])(?::[0-5][0-9])?|18(?::00)?))"
_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_id(text: str) -> Column:
    """Parse ASCII digits, optionally followed by ``.0``, as a signed 64-bit integer. Overflow returns null."""
    return regexp_extract(trim(text), _ID, 1).try_cast("bigint")


def parse_time(text: str) -> Column:
    """Parse a valid ISO timestamp with a ``T`` or space separator. Assumes UTC if there is no offset."""
    trimmed = trim(text)
    naive_pattern = rf"\A{_DATE}[T ]{_TIME}"
    return (
        when(trimmed.rlike(rf"{naive_pattern}\z"), concat(trimmed, lit("Z")))
        .when(trimmed.rlike(rf"{naive_pattern}{_UTC_OFFSET}\z"), trimmed)
        .try_cast("timestamp_ltz")
    )


def parse_number(text: str) -> Column:
    """Parse a finite decimal number with an optional sign, decimal point and exponent."""
    trimmed = trim(text)
    number = when(trimmed.rlike(_NUMBER), trimmed).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def is_missing_value(text: str) -> Column:
    """Check whether the text represents a missing value: null, empty, or ``nan`` (case-insensitive)."""
    return expr(f"{text} IS NULL OR lower(trim({text})) IN ('', 'nan')")
