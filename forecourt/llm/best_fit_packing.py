"""Best-fit packing: minimize the number of training sequences without splitting any document that fits into one.

A single plan covers the whole corpus. :mod:`forecourt.llm.linear_grouping` computes it from the histogram of
piece lengths. Spark indexes the pieces of each length, and a piece's index determines its slot in the plan.
Each task indexes its own pieces and only the counts are aggregated, so pieces are never globally sorted or
collected by length, however skewed the lengths are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, col

from forecourt.llm.corpus import text_or_empty
from forecourt.llm.linear_grouping import BinGroup, plan_bins
from forecourt.llm.sequences import get_storage_dtype, widen_ids
from forecourt.llm.tasks import to_binary_array, counts_to_offsets
from forecourt.llm.tokens import Vocabulary
from forecourt.operators.joins import Lookup, left_join_lookups
from forecourt.session import create_summary_df
from forecourt.sources.scratch import materialise

_PIECES_SCHEMA = "block long, length long, number long, doc_id long, piece int, start long, ids binary"
_SLOTS_SCHEMA = "length long, first_number long, end_number long, copies long, first_sequence long, first_offset long"


def pack_best_fit(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 1024,
    groups: int = 256,
    small_share: float = 0.25,
) -> DataFrame:
    """Pack all tokens of ``docs`` into sequences of at most ``max_length`` tokens.

    Only longer documents are split, into pieces of ``max_length`` of which the first may be shorter. Returns one
    row per piece with its ``doc_id``, its ``piece`` index, its ``start`` in the document, its ``length``, its token
    ``ids`` as little-endian 32-bit integers, and its assigned zero-based ``sequence_id`` and ``offset``.
    Use :func:`forecourt.llm.sequences.assemble_sequences` to build padded sequences from the result.

    Every row is a document, including duplicate rows and rows with null ids. A null or empty text encodes to just
    the end id, and very long texts are not truncated. Pieces of equal length are assigned in input order. Other
    columns are ignored, and empty input produces no pieces.

    Args:
        groups: Maximum number of size classes that large pieces are rounded up to. Rounding costs at most one
            sequence per ``groups`` large pieces, and planning time is cubic in ``groups``.
        small_share: Fraction of ``max_length`` up to which a piece counts as small and is used to fill gaps.
    """
    if min(max_length, groups) < 1 or not 0.01 <= small_share < 1:
        raise ValueError(
            "The length and the groups must be positive, and the small share lie from 0.01 to below 1"
        )
    pieces = materialise(_split_documents(docs, vocabulary, max_length), "pieces")
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    ) - col("count")
    partition_counts = materialise(
        pieces.groupBy("length", "block")
        .count()
        .withColumn("earlier", preceding_count),
        "tallies",
    )

    # Only one count per length is collected. The plan has a few bin groups per length, which bounds the broadcast size.
    length_counts = dict(partition_counts.groupBy("length").sum("count").collect())
    slots = create_summary_df(
        docs.sparkSession,
        _plan_to_slots(plan_bins(length_counts, max_length, groups, small_share)),
        _SLOTS_SCHEMA,
    )

    def assign_global_indices(condition: Column) -> DataFrame:
        partition_offsets = Lookup(
            partition_counts.filter(condition).drop("count"), ["length", "block"]
        )
        return left_join_lookups(
            pieces.filter(condition), partition_offsets
        ).withColumn("number", col("number") + col("earlier"))

    # Full pieces hold most tokens but need only one count per partition, so joining them separately avoids shuffling them.
    is_full = col("length") == max_length
    candidates = (
        assign_global_indices(is_full)
        .union(assign_global_indices(~is_full))
        .join(broadcast(slots), "length")
    )
    index_in_range = col("number") - col("first_number")
    return candidates.filter(
        (index_in_range >= 0) & (col("number") < col("end_number"))
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        widen_ids("ids", get_storage_dtype(vocabulary)).alias("ids"),
        (
            col("first_sequence") + call_function("div", index_in_range, col("copies"))
        ).alias("sequence_id"),
        (col("first_offset") + index_in_range % col("copies") * col("length")).alias(
            "offset"
        ),
    )


def _split_documents(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Tokenize and split documents. ``number`` indexes the pieces of each length within an input partition (``block``)."""
    storage_dtype = get_storage_dtype(vocabulary)

    def encode_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(max_length + 1, np.int64)
        for batch, token_ids, doc_lengths in vocabulary.encode(batches):
            pieces_per_doc = -(-doc_lengths // max_length)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), pieces_per_doc)
            piece_indices = (
                np.arange(len(doc_indices))
                - counts_to_offsets(pieces_per_doc)[doc_indices]
            )
            end_offsets = (
                doc_lengths[doc_indices]
                - (pieces_per_doc[doc_indices] - 1 - piece_indices) * max_length
            )
            lengths = np.minimum(end_offsets, max_length)

            length_counts = np.bincount(lengths, minlength=max_length + 1)
            local_indices = (
                lengths.argsort(kind="stable").argsort()
                + (running_counts - counts_to_offsets(length_counts)[:-1])[lengths]
            )
            running_counts += length_counts
            yield pa.record_batch(
                {
                    "block": np.full(len(doc_indices), TaskContext.get().partitionId()),
                    "length": lengths,
                    "number": local_indices,
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": end_offsets - lengths,
                    "ids": to_binary_array(token_ids.astype(storage_dtype), lengths),
                }
            )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(encode_and_split, _PIECES_SCHEMA)


def _plan_to_slots(bin_groups: Iterable[BinGroup]) -> Iterator[tuple[int, ...]]:
    """Convert the plan to index ranges of equal-length pieces, assigned to consecutive bins at ``copies`` per bin."""
    assigned, first_sequence = Counter(), 0
    for group in bin_groups:
        offset = 0
        for length, run in groupby(sorted(group.lengths, reverse=True)):
            copies = len(list(run))
            yield length, assigned[length], assigned[
                length
            ] + group.bins * copies, copies, first_sequence, offset
            assigned[length] += group.bins * copies
            offset += copies * length
        first_sequence += group.bins
