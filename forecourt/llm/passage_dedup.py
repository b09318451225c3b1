"""Hash-based substring deduplication that keeps only the first occurrence of each passage.

Texts are split into segments (lines or paragraphs), which are normalised, hashed and grouped by digest across
the corpus. Every occurrence but the first is removed using its original offsets. Short segments are removed only
if adjacent duplicates together reach the minimum length or cover the whole text. The full text is also a segment.

A passage pasted into the middle of a line changes that line's digest, so whole segments alone would miss
it. Texts therefore also get *inner* segments: fixed-length word n-grams. Their start positions are
content-defined, so they align in every copy of a passage regardless of its offset.

Inner segments are sparse and rarely fall on passage boundaries, so duplicate segments serve as *seeds*:
a second pass compares every sliding window of words around them to extend the match to the full passage.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    least,
    lit,
    shiftleft,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from forecourt.llm.corpus import join_on_row_key
from forecourt.llm.occurrences import find_duplicate_occurrences, select_ranked_texts
from forecourt.llm.tasks import rebatch_by_bytes, counts_to_offsets
from forecourt.operators.bloom import bloom_semi_join, bloom_anti_join
from forecourt.operators.joins import Lookup, inner_join_lookup
from forecourt.sources.scratch import materialise, workspace

_SEPARATOR_PATTERNS = {
    "line": re.compile(r"\n"),
    "paragraph": re.compile(r"\n[^\S\n]*+\n"),
}

# Whitespace lookup table by code point. There is no whitespace above U+3000, so the last entry covers the rest.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])

_TEXT_BYTES_PER_BATCH = 4 << 20

# Spark sorts much faster on a leading numeric column than on a struct, so this field precedes the full row key.
_SORT_HINT = "row.doc_id"

_WHITESPACE_PATTERN = re.compile(r"\s*")
_WINDOW_SCHEMA = pa.schema(
    [("start", pa.int32()), ("end", pa.int32()), ("digest", pa.binary())]
)
_UNIT_SCHEMA = pa.schema(
    [
        *_WINDOW_SCHEMA,
        ("word", pa.int32()),
        ("n_words", pa.int32()),
        ("text_words", pa.int32()),
        ("inner", pa.bool_()),
    ]
)


class _TokenizedText:
    """The normalised words of a text, with their start and end offsets in the original."""

    def __init__(self, text: str) -> None:
        self.normalised = " ".join(text.casefold().split()).encode()
        is_space = _IS_SPACE.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
        )
        self.starts, self.ends = (
            np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
        )

    def hashed(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Return the start and end offsets (in code points) and 128-bit digests of the given word ranges."""
        normalised = self.normalised
        (boundaries,) = (
            np.frombuffer(b" %b " % normalised, np.uint8) == 0x20
        ).nonzero()
        byte_ranges = zip(
            boundaries[start_indices].tolist(), (boundaries[end_indices] - 1).tolist()
        )
        digests = [xxh3_128_digest(normalised[start:end]) for start, end in byte_ranges]
        return self.starts[start_indices], self.ends[end_indices - 1], digests


@dataclass(frozen=True)
class Segmenter:
    """Splits text into segments for comparison, ignoring case and whitespace differences.

    Attributes:
        kind: ``"line"``, or ``"paragraph"`` for the text between blank lines.
        min_words: Minimum combined word count for adjacent duplicate lines or paragraphs to be removed, unless
            they cover the whole text. This preserves headings and stock phrases, which recur without being
            copied. Also the length of inner segments.
        passage_words: Any duplicate passage of at least this many words contains an inner segment and is removed
            in full, even across line breaks. ``None`` compares whole lines or paragraphs only.
    """

    kind: str = "line"
    min_words: int = 25
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.kind not in _SEPARATOR_PATTERNS:
            raise ValueError(
                f"The kind of unit must be one of {sorted(_SEPARATOR_PATTERNS)}"
            )
        if (
            not 1
            <= self.min_words
            <= (self.min_words if self.passage_words is None else self.passage_words)
        ):
            raise ValueError("min_words must lie between 1 and passage_words")

    def of(self, text: str) -> tuple[Sequence, ...]:
        """Segment and hash ``text``.

        Returns parallel sequences with one entry per segment: start offset, end offset, digest, first word index,
        segment word count, text word count, and whether it is an inner segment.
        """
        tokenized = _TokenizedText(text)
        n_words = len(tokenized.starts)
        boundaries = [
            0,
            *tokenized.starts.searchsorted(
                [sep.end() for sep in _SEPARATOR_PATTERNS[self.kind].finditer(text)]
            ).tolist(),
            n_words,
        ]
        whole_ranges = {
            (start, end)
            for start, end in [*zip(boundaries, boundaries[1:]), (0, n_words)]
            if start < end
        }
        inner_ranges = {
            (start, start + self.min_words)
            for start in self._inner_starts(tokenized.normalised.split())
        } - whole_ranges
        start_indices, end_indices = (
            np.fromiter(chain(*whole_ranges, *inner_ranges), np.int32).reshape(-1, 2).T
        )
        is_inner = np.arange(len(start_indices)) >= len(whole_ranges)
        return (
            *tokenized.hashed(start_indices, end_indices),
            start_indices,
            end_indices - start_indices,
            np.full(len(start_indices), n_words),
            is_inner,
        )

    def beside(self, text: str, seeds: np.ndarray) -> tuple[Sequence, ...]:
        """Return offsets and digests of the ``min_words`` windows extending up to :attr:`reach` words past a seed.

        Each row of ``seeds`` holds a start offset, a word count, and the number of words already resolved before
        and after the seed. Windows that do not extend beyond the resolved words are skipped.
        """
        tokenized, (seed_starts, seed_lengths, resolved_before, resolved_after) = (
            _TokenizedText(text),
            seeds.T,
        )
        first_window = tokenized.starts.searchsorted(seed_starts)
        last_window = first_window + seed_lengths - self.min_words
        n_windows = len(tokenized.starts) - self.min_words + 1
        range_starts, range_ends = (
            first_window - self.reach,
            last_window + resolved_after + 1,
        ), (first_window - resolved_before, last_window + self.reach + 1)
        range_starts, range_ends = (
            np.concatenate(bounds).clip(0, n_windows)
            for bounds in (range_starts, range_ends)
        )
        coverage_deltas = np.bincount(
            range_starts, minlength=n_windows + 1
        ) - np.bincount(np.maximum(range_starts, range_ends), minlength=n_windows + 1)
        (window_starts,) = coverage_deltas.cumsum().nonzero()
        return tokenized.hashed(window_starts, window_starts + self.min_words)

    @property
    def reach(self) -> int:
        """Maximum number of words a duplicate passage can extend beyond its outermost duplicate segment."""
        return 0 if self.passage_words is None else self.passage_words - self.min_words

    def _inner_starts(self, words: list[bytes]) -> list[int]:
        """Select inner segment starts by winnowing: take the minimum-hash n-gram in each ``passage_words`` window."""
        if self.passage_words is None or len(words) < self.passage_words:
            return []
        prefix_sums = np.fromiter(map(crc32, [b"", *words]), np.uint32).cumsum(
            dtype=np.uint32
        )
        hash_windows = sliding_window_view(
            prefix_sums[self.min_words :] - prefix_sums[: -self.min_words],
            self.reach + 1,
        )
        min_indices = hash_windows.argmin(axis=1) + np.arange(len(hash_windows))
        return [
            *min_indices[:-1][min_indices[:-1] != min_indices[1:]].tolist(),
            int(min_indices[-1]),
        ]


def find_duplicate_passages(
    docs: DataFrame, units: Segmenter = Segmenter(), rank: Column | str | None = None
) -> DataFrame:
    """Return one row per duplicate segment or window: ``doc_id``, ``start``, ``end`` and ``first_doc_id``.

    ``first_doc_id`` is the document with the first occurrence, chosen by lowest ``rank``, then lowest id, then
    lowest start offset. Offsets are zero-based, end-exclusive code point positions in the original text. Among
    duplicate rows, one is treated as the original and the others as copies.
    """

    def deduplicate_spans(repeats: DataFrame) -> DataFrame:
        return repeats.groupBy("row", "start", "end").agg(F.min("first").alias("first"))

    *_, distinct_spans = _find_duplicates(
        select_ranked_texts(docs, rank), units, deduplicate_spans
    )
    return distinct_spans.select(
        "row.doc_id", "start", "end", col("first.row.doc_id").alias("first_doc_id")
    )


def remove_repeated_passages(
    docs: DataFrame, units: Segmenter = Segmenter(), rank: Column | str | None = None
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id``, ``text``, ``n_removed_chars`` and ``removed`` per input row.

    ``removed`` holds the merged spans from :func:`find_duplicate_passages` as offsets into the original text,
    including trailing whitespace. A null text is returned as an empty string. Texts without duplicates are neither
    shuffled nor passed through Python a second time.
    """

    def clean_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            texts, removed = zip(
                *map(
                    _remove_spans,
                    *(
                        _arrow_column_to_list(batch[name])
                        for name in ("text", "repeats")
                    ),
                )
            )
            spans = pa.StructArray.from_arrays(
                np.concatenate(removed).T.astype(np.int32), ["start", "end"]
            )
            span_lists = pa.ListArray.from_arrays(
                counts_to_offsets([*map(len, removed)]), spans
            )
            yield pa.record_batch(
                [batch["doc_id"], pa.array(texts, pa.string()), span_lists],
                ["doc_id", "text", "removed"],
            )

    def group_spans_by_doc(repeats: DataFrame) -> DataFrame:
        packed_span = shiftleft(col("start").cast("long"), 32) + col("end")
        return (
            repeats.groupBy(_SORT_HINT, "row")
            .agg(collect_list(packed_span).alias("repeats"))
            .select("row", "repeats")
        )

    unaffected, candidates, repeats = _find_duplicates(
        select_ranked_texts(docs, rank), units, group_spans_by_doc
    )
    texts_with_spans = join_on_row_key(candidates, repeats, "left").select(
        "row.doc_id", "text", "repeats"
    )
    cleaned = texts_with_spans.mapInArrow(
        clean_partition,
        "doc_id long, text string, removed array<struct<start: int, end: int>>",
    )
    all_docs = cleaned.union(unaffected.select("row.doc_id", "text", array()))
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return all_docs.select(
        "doc_id", "text", n_removed.alias("n_removed_chars"), "removed"
    )


def _find_duplicates(
    texts: DataFrame, units: Segmenter, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the texts known to have no duplicates, the remaining candidate texts, and the aggregated duplicates.

    ``aggregate_fn`` receives the duplicate segments and the duplicate windows around them, excluding first
    occurrences, with columns ``row``, ``start``, ``end`` and ``first``.
    """
    columns = "row", "start", "end", "first"
    with workspace(texts.sparkSession) as persist:
        duplicates = persist(
            _filter_long_runs(
                find_duplicate_occurrences(
                    _segment_and_hash(texts, units.of, _UNIT_SCHEMA)
                ),
                units,
            ),
            "later",
        )
    with workspace(texts.sparkSession) as persist:
        affected_rows = persist(
            duplicates.select("row")
            .distinct()
            .join(_find_extension_seeds(duplicates, units), "row", "full"),
            "involved",
        )
        bloom_args = affected_rows, ["row"], affected_rows.count()
        candidates = persist(
            join_on_row_key(bloom_semi_join(texts, *bloom_args), affected_rows, "left"),
            "suspects",
        )
        windows = _segment_and_hash(
            candidates.dropna(subset="seeds"), units.beside, _WINDOW_SCHEMA
        )
        aggregated = persist(
            aggregate_fn(
                duplicates.select(*columns).union(
                    find_duplicate_occurrences(windows).select(*columns)
                )
            ),
            "repeats",
        )
    return bloom_anti_join(texts, *bloom_args), candidates, aggregated


def _segment_and_hash(
    texts: DataFrame, segment_fn: Callable[..., tuple[Sequence, ...]], fields: pa.Schema
) -> DataFrame:
    """Return ``row``, ``rank`` and ``fields`` per segment, passing the other input columns to ``segment_fn``."""
    input_cols = texts.drop("row", "rank").columns

    def concat_to_arrow(parts: Sequence[Sequence], data_type: pa.DataType) -> pa.Array:
        return pa.array(
            [*chain(*parts)] if data_type == pa.binary() else np.concatenate(parts),
            data_type,
        )

    def hash_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            field_values = [
                *zip(
                    *map(
                        segment_fn,
                        *(_arrow_column_to_list(batch[name]) for name in input_cols),
                    )
                )
            ]
            parent_rows = batch.select(["row", "rank"]).take(
                np.arange(len(batch)).repeat([*map(len, field_values[0])])
            )
            yield pa.record_batch(
                [
                    *parent_rows.columns,
                    *map(concat_to_arrow, field_values, fields.types),
                ],
                ["row", "rank", *fields.names],
            )

    schema = StructType(
        [texts.schema["row"], texts.schema["rank"], *from_arrow_schema(fields)]
    )
    return texts.mapInArrow(hash_segments, schema)


def _arrow_column_to_list(column: pa.Array) -> list:
    """Convert an Arrow column to a list. List values become NumPy arrays, with one row per struct for struct lists."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    entries = column.flatten()
    rows = (
        np.column_stack(entries.flatten())
        if pa.types.is_struct(entries.type)
        else entries.to_numpy()
    )
    return [
        rows[start:end]
        for start, end in pairwise(
            counts_to_offsets(column.value_lengths().fill_null(0)).tolist()
        )
    ]


def _filter_long_runs(duplicates: DataFrame, units: Segmenter) -> DataFrame:
    """Keep duplicate segments in contiguous runs that reach ``min_words`` or cover the whole text.

    Runs are computed separately for inner and whole segments.
    """
    min_run_words = least(lit(units.min_words), "text_words")
    runs = _with_run_bounds(duplicates, "row", "inner")
    return runs.where(col("run_stop") - col("run_start") >= min_run_words).select(
        duplicates.columns
    )


def _find_extension_seeds(duplicates: DataFrame, units: Segmenter) -> DataFrame:
    """Return ``seeds`` per ``row``: the first and duplicate occurrences of segments whose match may extend further.

    Words next to a segment are *resolved* if they are already being removed from all its duplicate occurrences.
    ``settled_before`` and ``settled_after`` count them, so the second pass can skip the interior of long duplicates.
    """
    start_index, n_words, run_start, run_stop = map(
        col, ("word", "n_words", "run_start", "run_stop")
    )
    words_before = when(run_start > 0, start_index - run_start).otherwise(units.reach)
    words_after = when(
        run_stop < col("text_words"), run_stop - start_index - n_words
    ).otherwise(units.reach)
    boundary_segments = _with_run_bounds(duplicates, "row").where(
        (n_words >= units.min_words) & (least(words_before, words_after) < units.reach)
    )
    margin_aggs = F.min(words_before).alias("settled_before"), F.min(words_after).alias(
        "settled_after"
    )
    unresolved = materialise(
        boundary_segments.groupBy("digest", "first", "n_words").agg(*margin_aggs),
        "seeds",
    )

    extent_cols = "n_words", "settled_before", "settled_after"
    duplicate_seeds = inner_join_lookup(
        duplicates, Lookup(unresolved.drop("first", "n_words"), ["digest"])
    ).select("row", "start", *extent_cols)
    seeds = duplicate_seeds.union(
        unresolved.select("first.row", "first.start", *extent_cols)
    )
    seed_list = collect_list(struct("start", *extent_cols)).alias("seeds")
    return seeds.groupBy(_SORT_HINT, "row").agg(seed_list).select("row", "seeds")


def _with_run_bounds(segments: DataFrame, *keys: str) -> DataFrame:
    """Add ``run_start`` and ``run_stop``, the word bounds of each contiguous run per ``keys`` (gaps and islands)."""
    segments = segments.withColumn("hint", col(_SORT_HINT))
    keys = ("hint", *keys)
    start_index = col("word")
    end_index = col("word") + col("n_words")
    ordered_window = Window.partitionBy(*keys).orderBy("word", "n_words")
    prev_max_end = F.max(end_index).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = when(start_index > coalesce(prev_max_end, lit(-1)), start_index)
    with_run_start = segments.withColumn("run_start", new_run_start).withColumn(
        "run_start", F.max("run_start").over(ordered_window)
    )
    return with_run_start.withColumn(
        "run_stop", F.max(end_index).over(Window.partitionBy(*keys, "run_start"))
    )


def _remove_spans(text: str, repeats: np.ndarray) -> tuple[str, np.ndarray]:
    """Remove the packed spans in ``repeats`` and their trailing whitespace, returning the text and merged spans."""
    spans = np.column_stack(np.divmod(np.sort(repeats), 1 << 32))
    if not len(spans):
        return text, spans
    spans = _merge_spans(spans)
    spans[:, 1] = [
        _WHITESPACE_PATTERN.match(text, end).end() for end in spans[:, 1].tolist()
    ]
    spans = _merge_spans(spans)
    boundaries = [0, *spans.ravel().tolist(), len(text)]
    return (
        "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        spans,
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    starts = spans[:, 0]
    max_ends = np.maximum.accumulate(spans[:, 1])
    is_boundary = np.concatenate(([True], starts[1:] > max_ends[:-1], [True]))
    return np.column_stack([starts[is_boundary[:-1]], max_ends[is_boundary[1:]]])
