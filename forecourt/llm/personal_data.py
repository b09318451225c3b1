"""PII detection by bootstrapping: learn context patterns from known identifiers and use them to find new ones.

Addresses and numbers in a known format are the seeds. The words around each mention form its *context patterns*,
such as ``call me on _``. Confidence propagates through a bipartite graph of patterns and identifiers
(after Agichtein and Gravano, "Snowball", 2000): a pattern is trusted if the identifiers in its slot are,
and an identifier is trusted if it fills a trusted pattern. This finds identifiers that the fixed recognizers miss,
such as a phone number without its country code. Everything runs in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    forall,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from forecourt.functions.text import lower_case
from forecourt.llm.arrays import let, prefix_scan, tabulate
from forecourt.llm.corpus import select_keyed_texts
from forecourt.operators.bloom import bloom_semi_join
from forecourt.operators.joins import Lookup, inner_join_lookup
from forecourt.sources.scratch import materialise

# Regexes for a context word and for the separator between it and the next word or the slot.
_WORD, _GAP = r"\p{L}++", r"[^\p{L}\p{N}\n]{1,4}+"


@dataclass(frozen=True)
class PiiRecognizer:
    """Recognizes one ``kind`` of PII as the leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``."""

    kind: str | None
    pattern: str
    is_valid: Callable[[Column], Column] = lambda _: lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        weighted = tabulate(
            length(reversed_digits),
            lambda i: substring(reversed_digits, i + 1, 1).cast("int") * (i % 2 + 1),
        )
        checksum = aggregate(
            weighted, lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
        )
        return when(
            length(reversed_digits).between(16, 19), checksum % 10 == 0
        ).otherwise(False)

    return let(reverse(_extract_digits(value)), passes_luhn)


# The possessive quantifiers and leading assertions do not change what matches. They keep matching time linear
# and stack depth constant.
PII_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PiiRecognizer("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ip),
    PiiRecognizer("card", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number),
    PiiRecognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
)

# Candidate identifiers for a pattern's slot: digit groups, or a token containing a digit, at sign or underscore.
CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9@_.+/-])(?:[+(]{0,2}[0-9]++(?:[\x20()/.-]{1,2}[0-9]++)++(?![\p{L}@_])"
    r"|(?=[\p{L}.+/-]*+[0-9@_])\+?[\p{L}0-9@_]++(?:[.+/-][\p{L}0-9@_]++)*+)"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern.

    A pattern's confidence for a kind is the summed confidence of the distinct identifiers of that kind in its slot,
    divided by the sum of all known identifiers' confidence in that slot and the smoothing term ``doubt``. Unknown
    identifiers do not affect the score, and duplicate documents add no evidence.

    Attributes:
        min_support: Minimum number of distinct identifiers of the kind that a pattern must match.
        min_specificity: Minimum fraction of the corpus-wide occurrences of a pattern's words that have an
            identifier in the slot. Filters out common words that appear next to identifiers by chance.
        min_length: Minimum identifier length in characters, unless it matches a known format.
        max_rounds: Optional iteration limit. Scoring otherwise continues until a round finds no new identifiers.
    """

    min_confidence: float = 0.7
    min_support: int = 5
    min_specificity: float = 0.1
    doubt: float = 2.0
    min_length: int = 7
    max_rounds: int | None = None


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Detect PII, returning ``doc_id`` and ``spans`` for each input row.

    Spans are sorted by kind, in :data:`PII_RECOGNIZERS` order, and then by start. Each has ``kind``, ``start``,
    ``end``, ``value``, ``confidence``, ``pattern`` and ``by_form``. Offsets are zero-based, end-exclusive code point
    positions. Matches from :data:`PII_RECOGNIZERS` are always included, with confidence 1 and ``by_form`` set.
    Any other trusted identifier is reported wherever it occurs, unless it overlaps such a match; ``pattern`` is
    the context that identified it. ``seeds`` can supply additional known identifiers, such as customer numbers,
    in ``value`` and ``kind`` columns.

    Null or empty texts have no spans, long texts are searched in full, and duplicate rows each get the full list
    of spans.
    """
    texts = select_keyed_texts(docs)
    kind_position = array_position(
        lit([recognizer.kind for recognizer in PII_RECOGNIZERS]), col("kind")
    )
    kind_order = (
        when(kind_position > 0, kind_position)
        .otherwise(len(PII_RECOGNIZERS) + 1)
        .alias("order")
    )
    span = struct(
        "kind", "start", "end", "value", "confidence", "pattern", "by_form"
    ).alias("span")
    sorted_spans = sort_array(collect_list(struct(kind_order, span)))["span"].alias(
        "spans"
    )
    spans_by_doc = (
        _detect_spans(texts, seeds, bootstrap).groupBy("row").agg(sorted_spans)
    )
    joined = texts.select("row").join(spans_by_doc.hint("merge"), "row", "left")
    return joined.select("row.doc_id", coalesce("spans", array()).alias("spans"))


def _detect_spans(
    texts: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return one row per PII span, with the ``row`` key of its document."""
    candidate_texts = texts.filter(col("text").rlike("[0-9@_]"))
    candidate_recognizer = PiiRecognizer(
        None, CANDIDATE_PATTERN, lambda value: length(value) >= bootstrap.min_length
    )
    mentions = materialise(
        candidate_texts.select(
            "row",
            inline(
                _extract_mentions(col("text"), (*PII_RECOGNIZERS, candidate_recognizer))
            ),
        ),
        "mentions",
    )
    has_known_format = col("kind").isNotNull()
    known_identifiers = mentions.filter(has_known_format).select("value", "kind")
    if seeds is not None:
        known_identifiers = known_identifiers.union(
            seeds.select("value", "kind").dropna()
        )

    seed_cols = {"confidence": lit(1.0), "pattern": lit(None).cast("string")}
    trusted_identifiers = _bootstrap_identifiers(
        texts, mentions, known_identifiers.withColumns(seed_cols), bootstrap
    )
    inferred_spans = inner_join_lookup(
        mentions.filter(~has_known_format).drop("kind"),
        Lookup(trusted_identifiers, ["value"]),
    )
    recognized_spans = mentions.filter(has_known_format).withColumns(
        seed_cols | {"by_form": lit(True)}
    )
    return recognized_spans.unionByName(
        inferred_spans.withColumn("by_form", lit(False))
    )


def _extract_mentions(text: Column, recognizers: Sequence[PiiRecognizer]) -> Column:
    """Extract all recognizer matches, dropping untyped candidates (null ``kind``) that overlap a typed match."""

    def drop_overlaps(mentions: Column) -> Column:
        def get_typed_offsets(field: str) -> Column:
            return transform(
                mentions,
                lambda mention: when(mention["kind"].isNotNull(), mention[field]),
            )

        def should_keep(entry: Column) -> Column:
            mention = entry["mention"]
            overlaps = (entry["last_end"] > mention["start"]) | (
                entry["next_start"] < mention["end"]
            )
            return mention["kind"].isNotNull() | ~overlaps.eqNullSafe(True)

        last_ends = prefix_scan(get_typed_offsets("end"), greatest).alias("last_end")
        next_starts = reverse(
            prefix_scan(reverse(get_typed_offsets("start")), least)
        ).alias("next_start")
        filtered = F.filter(
            arrays_zip(mentions.alias("mention"), last_ends, next_starts), should_keep
        )
        return transform(filtered, lambda entry: entry["mention"])

    return let(
        sort_array(
            concat(
                *(_find_valid_matches(text, recognizer) for recognizer in recognizers)
            )
        ),
        drop_overlaps,
    )


def _find_valid_matches(text: Column, recognizer: PiiRecognizer) -> Column:
    """Return the valid matches, each with up to three context words ``before`` and two ``after``.

    Offsets are the cumulative lengths of the matches and the gaps between them.
    """

    def extract_leading_words(gap: Column, count: int) -> Column:
        return regexp_extract(gap, rf"\A(?:{_GAP}{_WORD}){{0,{count}}}", 0)

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                lit(recognizer.kind).cast("string").alias("kind"),
                values[i].alias("value"),
                reverse(extract_leading_words(reverse(gaps[i]), 3)).alias("before"),
                extract_leading_words(gaps[i + 1], 2).alias("after"),
            )

        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            lambda a, b: a + b,
        )
        return F.filter(
            transform(ends, build_match),
            lambda match: recognizer.is_valid(match["value"]),
        )

    def split_and_locate(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, recognizer.pattern))
        return let(gaps, lambda gaps: locate_matches(values, gaps))

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), split_and_locate)


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Build context patterns with one to three words before the slot, two after it, or one on each side."""

    def extract_context(text: Column, pattern: str) -> Column:
        return regexp_substr(lower_case(text), lit(pattern))

    left = [
        extract_context(before, rf"(?<!\p{{L}})(?:{_WORD}{_GAP}){{{count}}}\z")
        for count in (1, 2, 3)
    ]
    right = [
        extract_context(after, rf"\A(?:{_GAP}{_WORD}){{{count}}}") for count in (1, 2)
    ]
    slot = lit("_")
    templates = [
        *((words, slot) for words in left),
        (slot, right[1]),
        (left[0], slot, right[0]),
    ]
    return array_compact(array(*(concat(*parts) for parts in templates)))


def _bootstrap_identifiers(
    texts: DataFrame, mentions: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return ``value``, ``confidence``, ``kind`` and ``pattern`` for the seeds and identifiers inferred from them."""
    occurrences = mentions.select(
        "value",
        explode(_build_context_patterns(col("before"), col("after"))).alias("pattern"),
    )
    edges = materialise(
        occurrences.groupBy("value", "pattern").agg(F.count("*").alias("uses")),
        "patterns",
    )
    get_specific_patterns = cache(
        lambda: Lookup(
            _select_specific_patterns(texts, edges, bootstrap), ["pattern"]
        ).measured()
    )

    def keep_highest_confidence(candidates: DataFrame) -> DataFrame:
        best = F.max(struct("confidence", "kind", "pattern")).alias("best")
        return materialise(
            candidates.groupBy("value").agg(best).select("value", "best.*"),
            "identifiers",
        )

    trusted = keep_highest_confidence(seeds)
    for _ in islice(repeat(None), bootstrap.max_rounds):
        confident_patterns = Lookup(
            _select_confident_patterns(edges, trusted, bootstrap), ["pattern"]
        ).measured()
        if not confident_patterns.size:
            break
        candidates = inner_join_lookup(
            edges.drop("uses"),
            Lookup(
                inner_join_lookup(confident_patterns.table, get_specific_patterns()),
                ["pattern"],
            ),
        )
        prev_trusted = trusted
        trusted = keep_highest_confidence(trusted.unionByName(candidates))
        if trusted.count() == prev_trusted.count():
            break
    return trusted


def _select_confident_patterns(
    edges: DataFrame, identifiers: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return ``pattern``, ``kind`` and ``confidence`` for patterns that meet the confidence and support thresholds."""
    labelled_edges = inner_join_lookup(
        edges, Lookup(identifiers.drop("pattern"), ["value"])
    )
    # Sum as decimals so that the result does not depend on row order.
    evidence = F.sum(col("confidence").cast("decimal(10, 9)")).alias("evidence")
    evidence_by_kind = labelled_edges.groupBy("pattern", "kind").agg(
        evidence, F.count("*").alias("support")
    )
    pattern_scores = evidence_by_kind.groupBy("pattern").agg(
        F.max(struct("evidence", "support", "kind")).alias("best"),
        F.sum("evidence").alias("all_evidence"),
    )
    confidence = col("best.evidence").cast("double") / (
        col("all_evidence").cast("double") + bootstrap.doubt
    )
    is_confident = (confidence >= bootstrap.min_confidence) & (
        col("best.support") >= bootstrap.min_support
    )
    return pattern_scores.filter(is_confident).select(
        "pattern", "best.kind", confidence.alias("confidence")
    )


def _select_specific_patterns(
    texts: DataFrame, edges: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return each ``pattern`` that meets ``min_support`` and, on at least one side of its slot, ``min_specificity``.

    This requires a second pass over the texts to count all occurrences of each side's n-gram (its ``cue``).
    """
    pattern_counts = edges.groupBy("pattern").agg(
        F.count("*").alias("values"), F.sum("uses").alias("uses")
    )
    # The slot is the underscore not adjacent to a letter, since a separator always lies between it and any word.
    contexts = split("pattern", r"(?<!\p{L})_(?!\p{L})")
    cue = explode(
        transform(contexts, lambda context: array_join(_extract_words(context), " "))
    ).alias("cue")
    cues = materialise(
        pattern_counts.filter(col("values") >= bootstrap.min_support).select(
            "pattern", "uses", cue
        ),
        "cues",
    )

    exploded_words = texts.select(
        _extract_words(lower_case(col("text"))).alias("words")
    ).select("words", posexplode("words"))
    ngrams = [col("col")]
    for offset in (1, 2):
        ngrams.append(concat(ngrams[-1], lit(" "), get("words", col("pos") + offset)))
    cue_occurrences = bloom_semi_join(
        exploded_words.select(explode(array(*ngrams)).alias("cue")),
        cues,
        ["cue"],
        4 * cues.count(),
    )
    cue_counts = inner_join_lookup(
        cues, Lookup(cue_occurrences.groupBy("cue").count(), ["cue"])
    )
    return (
        cue_counts.filter(col("uses") >= bootstrap.min_specificity * col("count"))
        .select("pattern")
        .distinct()
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)
