"""Strict parsers from strings to typed values. Each returns null for invalid input.

Spark's casts accept many malformed values (``2025-5``, ``1d``, ``NaN``, padding), so each parser
validates the format first and relies on the cast only for the range check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trovemark.functions.money import to_money

_JSON_NUMBER = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d{1,4})?"
_LENIENT_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,4})?"
_PLAIN_DECIMAL = r"[+-]?\d+(\.\d+)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP = _DATE + r"T\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
_WHOLE_SECONDS_LENGTH = len("yyyy-MM-ddTHH:mm:ss")


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse_finite_double(text: Column, pattern: str) -> Column:
    number = text.try_cast("double")
    return F.when(_full_match(text, pattern) & (F.abs(number) < float("inf")), number)


def parse_number(text: Column) -> Column:
    """Parse a finite JSON number as a double."""
    return _parse_finite_double(text, _JSON_NUMBER)


def parse_whole_number(text: Column) -> Column:
    """Parse an integral JSON number as a bigint. Accepts ``3`` and ``3.0``, but not ``3.5``."""
    decimal_value = text.try_cast("decimal(38,19)")
    is_integral = (decimal_value % 1 == 0) & (text.try_cast("double") % 1 == 0)
    integer_value = F.coalesce(
        text.try_cast("bigint"), F.when(is_integral, decimal_value.try_cast("bigint"))
    )
    return F.when(_full_match(text, _JSON_NUMBER), integer_value)


def parse_money(text: Column) -> Column:
    """Parse a number in decimal or scientific notation, rounding to nine decimal places."""
    return F.when(_full_match(text, _LENIENT_NUMBER), to_money(text))


def parse_dollars(text: Column) -> Column:
    """Parse a formatted price such as ``$2,071.40`` as a double."""
    return _parse_finite_double(F.trim(F.translate(text, "$,", "")), _PLAIN_DECIMAL)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(_full_match(text, _DATE), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and an optional zone offset, normalised to UTC."""
    sign = F.substring(text, -6, 1)
    has_offset = (F.length(text) > _WHOLE_SECONDS_LENGTH) & sign.isin("+", "-")
    minutes = F.substring(text, -5, 2).cast("int") * 60 + F.substring(text, -2, 2).cast(
        "int"
    )
    offset = F.make_dt_interval(mins=F.when(sign == "-", -minutes).otherwise(minutes))
    offset_adjusted = (
        F.left(text, F.length(text) - 6).try_cast("timestamp_ntz") - offset
    )
    timestamp = F.when(has_offset, offset_adjusted).otherwise(
        text.try_cast("timestamp_ntz")
    )
    return F.when(_full_match(text, _TIMESTAMP), timestamp)
