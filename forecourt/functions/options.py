"""Parsing of a vehicle's optional equipment, which is stored as a list serialised to a string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    trim,
    when,
    xxhash64,
)

from forecourt.functions.text import lower_case

_JSON_PARSE_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}

# Matches a single- or double-quoted string, possibly unterminated. Captures the opening quote and the remainder.
_QUOTED_STRING_PATTERN = "|".join(
    rf"({quote})((?:[^{quote}\\]++|\\.)*+{quote}?)" for quote in "\"'"
)


def normalise_options(options: Column) -> Column:
    """Return the string unchanged if it is enclosed in square brackets, otherwise ``"[]"``."""
    return when(options.startswith("[") & options.endswith("]"), options).otherwise(
        "[]"
    )


def has_options(options: Column) -> Column:
    """Return 1 if the string is a single well-formed, non-empty list, otherwise 0."""
    return when(size(_parse_json_array(normalise_options(options))) > 0, 1).otherwise(0)


def option_names(options: Column) -> Column:
    """Return the distinct option names, lowercased and trimmed, or null if the list is malformed."""
    # The parser also returns numbers and objects as strings, so prefix string literals with a space to identify them.
    prefixed_json = regexp_replace(
        normalise_options(options), _QUOTED_STRING_PATTERN, "$1$3 $2$4"
    )
    strings = F.filter(
        _parse_json_array(prefixed_json), lambda element: element.startswith(" ")
    )
    return array_remove(
        array_distinct(transform(strings, lambda text: trim(lower_case(text)))), ""
    )


def _parse_json_array(text: Column) -> Column:
    """Parse JSON into an array of strings; return null unless the input is exactly one well-formed array."""
    # Spark's JSON reader ignores trailing content after the first value. To check that the input is fully
    # consumed, wrap it in an outer array, followed by a sentinel that the input cannot contain.
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(",["), sentinel, lit("]]"))

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(get(get(parsed, 1), 0) == sentinel, get(parsed, 0))

    # The single-element array binds the parsed value to a lambda variable, so the input is parsed only once.
    return transform(
        array(from_json(wrapped_json, "array<array<string>>", _JSON_PARSE_OPTIONS)),
        unwrap_if_valid,
    )[0]
