"""Parse free-text paint names into a French base colour and an adjective."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, when

from forecourt.functions.colours import base_colour, colour_remainder
from forecourt.functions.text import token_count
from forecourt.operators.adjectives import (
    adjectives,
    detect_language_by_lexicon,
    tag_words,
)
from forecourt.sources.scratch import materialise

PAINT_COLUMN = "vehicle_external_color"

# Takes a DataFrame and the name of its text column, and adds ``detected_lang``.
DetectLanguage = Callable[[DataFrame, str], DataFrame]


def parse_paint_names(
    listings: DataFrame, lexicon: DataFrame, detect: DetectLanguage | None = None
) -> DataFrame:
    """Return one row per distinct paint name, with ``color``, ``detected_lang`` and ``adjectives``.

    A one-token name has no adjective. In a two-token name, it is the text left after removing the colour.
    Only longer names use language detection: ``detect`` if provided, otherwise the language with the
    most lexicon matches. Text is processed once per distinct name, not once per listing.
    """
    paint = col(PAINT_COLUMN)
    is_long = token_count(paint) > 2
    paint_names = materialise(listings.select(PAINT_COLUMN).distinct(), "paints")

    tagged = tag_words(
        paint_names.withColumn("phrase", when(is_long, colour_remainder(paint))),
        "phrase",
        lexicon,
    )
    if detect is None:
        with_language = tagged.withColumn(
            "detected_lang", detect_language_by_lexicon(col("tagged"))
        )
    else:
        with_language = detect(tagged, "phrase")
    first_adjective = get(
        adjectives(col("phrase"), col("tagged"), col("detected_lang")), 0
    )
    return with_language.select(
        PAINT_COLUMN,
        base_colour(paint).alias("color"),
        when(is_long, col("detected_lang")).alias("detected_lang"),
        when(is_long, first_adjective)
        .when(paint.contains(" "), colour_remainder(paint))
        .alias("adjectives"),
    )
