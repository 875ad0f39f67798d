"""Strict parsers for timestamps and numbers stored as strings.

Spark's casts also accept bare years, zone offsets, exponents and "NaN". These are invalid in a
ticket extract, so a value must match the expected format before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDING_PATTERN = r"\p{IsWhite_Space}*"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?)?"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"


def parse_time(text: Column | str) -> Column:
    """Parse an ISO date with an optional time as a timestamp, or return null if invalid."""
    return _extract_full_match(text, _TIMESTAMP_PATTERN).try_cast("timestamp")


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal number as a double, or return null if invalid."""
    return _extract_full_match(text, _DECIMAL_PATTERN).try_cast("double")


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract(
        text, rf"\A{_PADDING_PATTERN}({pattern}){_PADDING_PATTERN}\z", 1
    )
