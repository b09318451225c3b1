"""Base colour extraction from free-text paint names."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    nullif,
    regexp_extract,
    replace,
    try_element_at,
    when,
)

from forecourt.functions.text import first_token, lower_case, strip_space

# English-to-French colour mapping. Both the keys and the values are recognised as colour words.
FRENCH_COLOURS = {
    "blue": "bleu",
    "red": "rouge",
    "green": "vert",
    "yellow": "jaune",
    "orange": "orange",
    "purple": "violet",
    "pink": "rose",
    "gray": "gris",
    "grey": "gris",
    "black": "noir",
    "white": "blanc",
    "brown": "marron",
}

COLOUR_WORDS = tuple(dict.fromkeys([*FRENCH_COLOURS, *FRENCH_COLOURS.values()]))

_WORD_CHARACTERS = r"\p{L}\p{N}_"
_COLOUR_WORD_PATTERN = rf"(?:\A|[^{_WORD_CHARACTERS}])((?i:{'|'.join(COLOUR_WORDS)}))(?![{_WORD_CHARACTERS}])"


def translate_colour(word: Column) -> Column:
    """Translate a lowercase colour word to French, leaving other values unchanged."""
    translations = create_map(*map(lit, chain.from_iterable(FRENCH_COLOURS.items())))
    return coalesce(try_element_at(translations, word), word)


def find_colour(paint: Column) -> Column:
    """Return the first case-insensitive, whole-word colour match in its original case, or null if none."""
    return nullif(regexp_extract(paint, _COLOUR_WORD_PATTERN, 1), lit(""))


def base_colour(paint: Column) -> Column:
    """Return the French base colour of a paint name, falling back to its first token if no colour matches.

    A name without spaces is looked up by exact, case-sensitive match.
    """
    colour = coalesce(
        translate_colour(lower_case(find_colour(paint))), first_token(paint)
    )
    return when(paint.contains(" "), colour).otherwise(translate_colour(paint))


def colour_remainder(paint: Column) -> Column:
    """Remove the colour from a paint name, including substring matches: ``bleu bleuté`` becomes ``té``."""
    return strip_space(replace(paint, coalesce(find_colour(paint), first_token(paint))))
