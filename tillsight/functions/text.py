"""Strict parsing of string fields in the point-of-sale feed.

Spark's casts accept formats that are invalid in the feed (tabs, exponents, partial dates), so each
value is validated against a regex first. Values that fail to parse become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_not_blank(text: Column | str) -> Column:
    """Check whether the string contains anything other than spaces. Returns false for null."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def strict_date(text: Column | str) -> Column:
    """Parse a valid yyyy-MM-dd date in year 1000 or later."""
    return _cast_if_matches(text, r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}", "date")


def strict_int(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return _cast_if_matches(text, r"[+-]?[0-9]+", "int")


def strict_amount(text: Column | str) -> Column:
    """A plain decimal number that fits decimal(10,2), with half cents going away from zero."""
    return _cast_if_matches(text, r"[+-]?[0-9]+(\.[0-9]+)?", "decimal(10,2)")


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(rf"\A{pattern}\z"), trimmed.try_cast(data_type))
