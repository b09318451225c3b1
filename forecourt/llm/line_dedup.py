"""Line deduplication: keep only the first occurrence of each three-line window in the corpus.

This follows Raffel et al., "Exploring the Limits of Transfer Learning with a Unified Text-to-Text
Transformer" (2020). It removes menus, footers and licence blocks but keeps isolated repeated lines.
Only digests and line numbers are shuffled to find the duplicates. Everything runs in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    inline,
    lit,
    md5,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
)

from forecourt.llm.arrays import expand_spans, let, collapse_to_ranges, tabulate
from forecourt.llm.occurrences import select_ranked_texts, with_duplicate_spans

_WHITESPACE_CHARS = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = 3, rank: Column | str | None = None
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed`` for each input row.

    A window is ``window_lines`` consecutive lines, compared after trimming whitespace and skipping blank
    lines. Its first occurrence is the one with the lowest ``rank``, then document id, then line number.
    All lines covered by a later occurrence are removed, including blank lines inside it. ``removed``
    lists them as merged ranges of line numbers, zero-based and end-exclusive.

    A text with fewer lines than a window is unchanged, and a null text becomes empty. Among duplicate
    rows, one counts as the first occurrence and the rest as its duplicates.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    texts = select_ranked_texts(docs, rank)
    lines = split("text", "\n")
    removed_indices = col("gone")
    with_spans = with_duplicate_spans(
        texts,
        texts.select("rank", "row", inline(_hash_line_windows(lines, window_lines))),
    )
    return with_spans.withColumn(
        "gone", coalesce(expand_spans(col("repeats")), array())
    ).select(
        "doc_id",
        when(F.size(removed_indices) == 0, col("text"))
        .otherwise(_remove_lines(lines, removed_indices))
        .alias("text"),
        when(col("text") == "", 0)
        .otherwise(F.size(lines))
        .cast("long")
        .alias("n_lines"),
        F.size(removed_indices).cast("long").alias("n_removed"),
        collapse_to_ranges(removed_indices).alias("removed"),
    )


def _hash_line_windows(lines: Column, size: int) -> Column:
    """Return the ``start`` line, ``end`` line and 128-bit ``digest`` of each window."""
    trimmed = transform(lines, lambda line: btrim(line, lit(_WHITESPACE_CHARS)))
    numbered = transform(
        trimmed, lambda line, index: struct(index.alias("no"), line.alias("line"))
    )

    def hash_window(window: Column) -> Column:
        digest = unhex(md5(array_join(window["line"], "\n")))
        return struct(
            window[0]["no"].alias("start"),
            (window[size - 1]["no"] + 1).alias("end"),
            digest.alias("digest"),
        )

    def hash_sliding_windows(non_blank: Column) -> Column:
        return transform(
            tabulate(
                F.size(non_blank) - size + 1,
                lambda start: F.slice(non_blank, start + 1, size),
            ),
            hash_window,
        )

    return let(
        F.filter(numbered, lambda entry: entry["line"] != ""), hash_sliding_windows
    )


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(lines, join_remaining_lines)
