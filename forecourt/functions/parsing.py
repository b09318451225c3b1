"""Strict parsing of CSV lines and fields.

Spark's built-in CSV reader and casts are lenient: they repair stray quotes, trim whitespace and round excess
decimal places. External files are validated against exact patterns instead, so nothing is silently coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
)

# Matches a quoted field (quotes escaped by doubling) or an unquoted one. Possessive quantifiers prevent backtracking.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches; anchoring with ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, with empty fields as null. Return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_CSV_FIELD_PATTERN}),"), 1
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        is_full_match(line, rf"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"),
        transform(raw_fields, unquote),
    )
    return transform(fields, lambda field: when(field != "", field))


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is malformed or does not fit the type."""
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    if isinstance(data_type, DateType):
        return when(is_full_match(text, _ISO_DATE_PATTERN), value)
    if isinstance(data_type, IntegralType):
        return when(is_full_match(text, _INTEGER_PATTERN), value)
    if isinstance(data_type, DecimalType):
        return when(
            is_full_match(
                text, rf"{_INTEGER_PATTERN}(?:\.[0-9]{{1,{data_type.scale}}})?"
            ),
            value,
        )
    if isinstance(data_type, DoubleType):
        return when(
            is_full_match(text, DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value
        )
    raise TypeError(f"No strict reading is defined for {data_type.simpleString()}")
