"""Lexicon-based adjective extraction for short French and English texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_union,
    col,
    collect_list,
    collect_set,
    concat_ws,
    exists,
    first,
    flatten,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from forecourt.functions.missing import null_to_zero
from forecourt.functions.text import first_token, lower_case, words
from forecourt.operators.joins import Lookup, left_join_lookups
from forecourt.sources.scratch import ensure_materialised

# Languages supported for adjective extraction, in priority order.
LANGUAGES = ("fr", "en")

# French suffixes that mark a word as an adjective even if it is not in the lexicon.
ADJECTIVE_ENDINGS = (
    "é ée és ées ant ante ants antes eux euse euses if ive ifs ives".split()
)


def tag_words(texts: DataFrame, column: str, lexicon: DataFrame) -> DataFrame:
    """Add ``tagged``: the words of ``column`` in order, each with its (lang, pos_tag) pairs from the lexicon.

    The rows of ``texts`` must be distinct. Only the first word carries the full row, and the others carry
    just its hash, so shuffle size is linear rather than quadratic in the text length.
    """
    tags = collect_set(struct("lang", "pos_tag")).alias("tags")
    tags_by_word = lexicon.groupBy(col("word").alias("entry")).agg(tags)
    tokens = (
        texts.select(struct("*").alias("row"))
        .withColumn("digest", unhex(sha2(to_json("row"), 256)))
        .select(
            "*", posexplode_outer(words(col("row")[column])).alias("position", "word")
        )
        .withColumns(
            {
                "row": when(null_to_zero("position") == 0, col("row")),
                "entry": lower_case("word"),
            }
        )
    )
    tagged_word = when(col("word").isNotNull(), struct("position", "word", "tags"))
    return (
        left_join_lookups(tokens, Lookup(tags_by_word, ["entry"]))
        .groupBy("digest")
        .agg(
            first("row", ignorenulls=True).alias("row"),
            sort_array(collect_list(tagged_word)).alias("tagged"),
        )
        .select("row.*", "tagged")
    )


def detect_language_by_lexicon(tagged_words: Column) -> Column:
    """Return the language with the most lexicon matches. Ties, even at zero, prefer French, then English."""
    matched_languages = flatten(array_compact(tagged_words["tags"]))["lang"]
    candidates = array_union(lit(list(LANGUAGES)), sort_array(matched_languages))

    def score_language(language: Column, priority: Column) -> Column:
        match_count = size(
            F.filter(
                tagged_words,
                lambda word: array_contains(word["tags"]["lang"], language),
            )
        )
        return struct(
            match_count.alias("known"),
            (-priority).alias("preference"),
            language.alias("lang"),
        )

    return array_max(transform(candidates, score_language))["lang"]


def adjectives(text: Column, tagged_words: Column, language: Column) -> Column:
    """Extract adjectives and adjective-conjunction-adjective spans, ordered by start position, then length.

    Falls back to the text's first token if nothing matches or the language is unsupported.
    """

    def has_tag(position: Column, pos_tag: str) -> Column:
        tags = get(tagged_words, position)["tags"]
        return exists(
            tags, lambda tag: (tag["lang"] == language) & (tag["pos_tag"] == pos_tag)
        )

    def find_matches_at(token: Column, position: Column) -> Column:
        word = token["word"]
        is_adjective = has_tag(position, "ADJ") | word.rlike(
            rf"(?:{'|'.join(ADJECTIVE_ENDINGS)})\z"
        )
        is_span = (
            has_tag(position, "ADJ")
            & has_tag(position + 1, "CCONJ")
            & has_tag(position + 2, "ADJ")
        )
        span = concat_ws(
            " ",
            word,
            get(tagged_words, position + 1)["word"],
            get(tagged_words, position + 2)["word"],
        )
        return array(when(is_adjective, word), when(is_span, span))

    matches = when(
        language.isin(*LANGUAGES),
        array_compact(flatten(transform(tagged_words, find_matches_at))),
    )
    return get(
        F.filter(
            array(matches, array(first_token(text))),
            lambda candidate: size(candidate) > 0,
        ),
        0,
    )


def list_adjectives(phrases: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return ``phrase_id``, ``hit_no`` and ``adjective`` for each match in a non-null ``phrase``, using its ``lang``.

    Duplicate phrases are common, so they are deduplicated before tagging and the matches are joined back.
    """
    texts = phrases.filter(col("phrase").isNotNull()).fillna({"lang": ""})
    tagged_df = tag_words(
        ensure_materialised(texts.select("phrase", "lang").distinct(), "phrases"),
        "phrase",
        lexicon,
    )
    matches = tagged_df.select(
        "phrase",
        "lang",
        adjectives(col("phrase"), col("tagged"), col("lang")).alias("hits"),
    )
    return (
        left_join_lookups(texts, Lookup(matches, ["phrase", "lang"]))
        .select("phrase_id", posexplode("hits").alias("position", "adjective"))
        .select("phrase_id", (col("position") + 1).alias("hit_no"), "adjective")
    )
