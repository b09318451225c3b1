"""Normalisation, tokenisation and code extraction for listing text.

A *word* is delimited by any Unicode whitespace, including tabs and non-breaking spaces. A *token* is
delimited by single ASCII spaces and may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    substring_index,
    upper,
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def lower_case(text: Column | str) -> Column:
    """Convert to lowercase using Unicode rules; plain ``lower`` would depend on the system locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def upper_case(text: Column | str) -> Column:
    """Convert to uppercase using Unicode rules, regardless of the system locale."""
    return collate(upper(collate(text, "UNICODE")), "UTF8_BINARY")


def words(text: Column) -> Column:
    """Split text into an array of words."""
    return regexp_extract_all(text, lit(f"[^{_WHITESPACE_PATTERN}]+"), 0)


def token_count(text: Column) -> Column:
    """Count the tokens, including empty ones."""
    return length(text) - length(replace(text, lit(" "))) + 1


def first_token(text: Column) -> Column:
    """Return the text before the first ASCII space, or the whole string if there is none."""
    return substring_index(text, " ", 1)


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and line breaks."""
    # The lookbehind limits matching to one attempt per interior whitespace run, rather than one per character.
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}+|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def dealer_key(owner: Column | str = "owner_correlation_id") -> Column:
    """Uppercase a listing's seller id to match the ``ccl_numero`` join key in contracts."""
    return upper_case(owner)


def zip_prefix(zip_code: Column) -> Column:
    """Return the postcode area: the first two characters, which need not be digits."""
    return substring(zip_code, 1, 2)


def motor_type(motorization: Column) -> Column:
    """Extract the engine family from a string such as ``1.6 DTX 110``; null unless it has exactly three words."""
    word = f"[^{_WHITESPACE_PATTERN}]++"
    separator = f"{_WHITESPACE_PATTERN}++"
    pattern = rf"\A{_WHITESPACE_PATTERN}*+{word}{separator}({word}){separator}{word}{_WHITESPACE_PATTERN}*+\z"
    return nullif(regexp_extract(motorization, pattern, 1), lit(""))
