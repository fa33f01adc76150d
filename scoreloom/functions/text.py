"""Strict parsers for CSV fields, numbers, booleans and timestamps.

``from_csv`` repairs invalid quoting and ``cast`` accepts ``1d``, ``0x1p3`` or ``Infinity``. Malformed
lines must be rejected rather than coerced, so these expressions return null for invalid input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.expressions import bind
from scoreloom.functions.numeric import finite_or_null

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_CSV_LINE_PATTERN = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_SHORT_INTEGER_PATTERN = r"\A-?\d{1,18}\z"
_BIGINT_DIGITS = 19
_INFINITY_PATTERN = r"(?i)\A *+[+-]?inf(?:inity)? *+\z"
_BOOLEAN_PATTERN = r"(?i)\A *+(?:true|false) *+\z"

# ISO 8601 timestamp and UTC offset.
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE_PATTERN), F.transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def finite_number(text: Column) -> Column:
    """Parse a decimal with optional sign, exponent and surrounding spaces as a finite double, or return null."""
    return F.when(
        text.rlike(_DECIMAL_PATTERN), bind(text.try_cast("double"), finite_or_null)
    )


def any_number(text: Column) -> Column:
    """Parse a number like ``finite_number``, but also accept ``inf`` and ``Infinity``."""
    return F.when(
        text.rlike(f"{_DECIMAL_PATTERN}|{_INFINITY_PATTERN}"), text.try_cast("double")
    )


def truth_value(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean, or return null."""
    return F.when(text.rlike(_BOOLEAN_PATTERN), text.try_cast("boolean"))


def plain_time(text: Column) -> Column:
    """Parse a timestamp without a UTC offset as ``timestamp_ntz``, or return null."""
    return F.when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def zoned_time(text: Column) -> Column:
    """Parse a timestamp with a UTC offset as ``timestamp_ltz``, or return null."""
    return F.when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
        text.try_cast("timestamp_ltz"),
    )


def whole_number(text: Column) -> Column:
    """Parse an integral decimal that fits in 64 bits (``34``, ``34.0``, ``3.4e1``) as a bigint, or return null.

    No precision is lost, because the value is never converted to a double.
    """
    return F.when(text.rlike(_SHORT_INTEGER_PATTERN), text.try_cast("long")).when(
        text.rlike(_DECIMAL_PATTERN), bind(F.trim(text), _shift_decimal_point)
    )


def _shift_decimal_point(number: Column) -> Column:
    digits = F.regexp_extract(
        F.regexp_replace(number, r"[eE].*|[+.-]", ""), r"\A\d*[1-9]", 0
    )
    exponent = F.coalesce(
        F.regexp_substr(number, F.lit(r"(?<=[eE]).+")).cast("double"), F.lit(0.0)
    )
    n_zeros = (
        F.length(F.regexp_extract(number, r"\A[+-]?(\d*)", 1))
        + exponent
        - F.length(digits)
    )
    integer_text = F.concat(
        F.regexp_extract(number, r"\A-?", 0),
        digits,
        F.repeat(F.lit("0"), n_zeros.cast("int")),
    )
    return F.when(digits == "", F.lit(0).cast("long")).when(
        n_zeros.between(0, _BIGINT_DIGITS), integer_text.try_cast("long")
    )
