"""Sequence packing that maintains the target source mix throughout the training data.

Each source is a token queue, scheduled with deficit round-robin. In every round a queue is credited with its
share of a sequence. It emits as many whole *packets* of ``least_piece`` tokens as its credit allows and carries
the remainder forward as its deficit. A large source thus gets its share of every sequence, while a small one
occasionally emits a chunk of useful size. Initial deficits are staggered so that small queues do not all emit
in the same round.

A token's round is determined by its position in its queue. Spark can therefore sort tokens by round and compute
offsets with a cumulative sum, which carries deficits across tasks without enumerating the sources. Texts are
tokenized once and their ids are shuffled by *run*, a group of consecutive rounds. This spreads a hot source
across all runs and avoids skew.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.arrays import let
from forecourt.llm.corpus import text_or_empty
from forecourt.llm.sequences import assemble_sequences, get_storage_dtype, widen_ids
from forecourt.llm.tasks import to_binary_array
from forecourt.llm.tokens import Vocabulary
from forecourt.operators.joins import Lookup, left_join_lookups
from forecourt.session import create_summary_df
from forecourt.sources.scratch import materialise

MIN_PIECE_TOKENS = 32

# Share left for unlisted sources when the configured shares sum to 1. Those sources are then packed last.
_MIN_REMAINING_SHARE = 1e-6


def pack_by_source_mix(
    docs: DataFrame,
    vocabulary: Vocabulary,
    seq_length: int = 4096,
    shares: Mapping[str, float] | None = None,
    least_piece: int = MIN_PIECE_TOKENS,
    run_rounds: int = 64,
) -> DataFrame:
    """Pack all tokens in ``docs`` into sequences of ``seq_length``. Only the last sequence can be shorter.

    Returns one row per chunk: ``doc_id``, ``source``, ``doc_tokens``, its ``start`` in the document, its ``length``,
    its ``ids`` as little-endian 32-bit integers, the zero-based ``sequence_id``, and its ``offset`` in that sequence.

    Input order is preserved within each source, so sort or shuffle first if order matters. Every row is treated as
    a document, including duplicate rows and rows with null ids. A null or empty text yields only the end token id,
    and long texts are not truncated. Null is a valid source, and is used for every row if there is no ``source``
    column. Other columns are ignored, and empty input produces no chunks.

    Args:
        shares: Target share per source. Unlisted sources split the remainder in proportion to their size, so the
            default mix matches the corpus. When a source is exhausted, the others take over its share.
        least_piece: Minimum chunk size in tokens, except at document or sequence boundaries. After each round,
            a source's emitted token count is within this many tokens of its accumulated credit.
        run_rounds: The number of rounds that are sorted together. It does not affect the result.
    """
    shares = dict(shares or {})
    if (
        min(seq_length, least_piece, run_rounds, *shares.values()) <= 0
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "Lengths and shares must be positive, and the shares may add up to at most 1"
        )
    queued_docs = _assign_queues(
        materialise(_tokenize_documents(docs, vocabulary), "tokens"), shares, seq_length
    )
    round_chunks = _split_into_rounds(least_piece)
    bytes_per_token = get_storage_dtype(vocabulary).itemsize
    run_id = _int_div(col("round"), run_rounds).alias("run")
    run_totals = (
        queued_docs.select(inline(round_chunks))
        .groupBy(run_id)
        .agg(F.sum("tokens").alias("tokens"))
    )

    def slice_ids(ids: Column, start: Column, n_tokens: Column) -> Column:
        return substring(ids, start * bytes_per_token + 1, n_tokens * bytes_per_token)

    def attach_ids(ids: Column) -> Column:
        return transform(
            round_chunks,
            lambda chunk: chunk.withField(
                "ids", slice_ids(ids, chunk["start"], chunk["tokens"])
            ),
        )

    doc_cols = "doc_id", "source", "doc_tokens"
    chunks = queued_docs.select(
        *doc_cols, "position", inline(let(col("ids"), attach_ids))
    ).select("*", run_id)
    run_window = (
        Window.partitionBy("run")
        .orderBy("round", "source", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    global_start = col("run_start") + F.sum("tokens").over(run_window) - col("tokens")
    positioned_chunks = chunks.join(
        _compute_run_offsets(run_totals).hint("shuffle_hash"), "run"
    ).withColumn("place", global_start)

    global_start = col("place")
    global_end = col("place") + col("tokens")
    sequence_id = col("sequence_id")
    sequence_ids = explode(
        sequence(
            _int_div(global_start, seq_length), _int_div(global_end - 1, seq_length)
        )
    )
    slice_start = greatest(global_start, sequence_id * seq_length)
    slice_end = least(global_end, (sequence_id + 1) * seq_length)
    return positioned_chunks.withColumn("sequence_id", sequence_ids).select(
        *doc_cols,
        (col("start") + slice_start - global_start).alias("start"),
        (slice_end - slice_start).alias("length"),
        widen_ids(
            slice_ids(col("ids"), slice_start - global_start, slice_end - slice_start),
            get_storage_dtype(vocabulary),
        ).alias("ids"),
        "sequence_id",
        (slice_start % seq_length).alias("offset"),
    )


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    seq_length: int = 4096,
    shares: Mapping[str, float] | None = None,
    pad_id: int = 0,
    least_piece: int = MIN_PIECE_TOKENS,
) -> DataFrame:
    """Assemble the chunks from :func:`pack_by_source_mix` into full sequences.

    The last sequence is padded unless its length is a power of two.
    """
    return assemble_sequences(
        pack_by_source_mix(docs, vocabulary, seq_length, shares, least_piece),
        seq_length,
        pad_id,
    )


def _tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, recording its input partition (``block``) and per-source offset in it (``position``)."""
    storage_dtype = get_storage_dtype(vocabulary)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        source_offsets = Counter()
        for batch, ids, token_counts in vocabulary.encode(batches):
            positions = []
            for source, count in zip(
                batch["source"].to_pylist(), token_counts.tolist()
            ):
                positions.append(source_offsets[source])
                source_offsets[source] += count
            yield pa.record_batch(
                {
                    "block": np.full(
                        len(token_counts), TaskContext.get().partitionId()
                    ),
                    "position": positions,
                    "doc_id": batch["doc_id"],
                    "source": batch["source"],
                    "doc_tokens": token_counts,
                    "ids": to_binary_array(ids.astype(storage_dtype), token_counts),
                }
            )

    source = (col("source") if "source" in docs.columns else lit(None)).cast("string")
    texts = docs.select(
        col("doc_id").cast("long"),
        source.alias("source"),
        text_or_empty().alias("text"),
    )
    schema = "block long, position long, doc_id long, source string, doc_tokens long, ids binary"
    return texts.mapInArrow(tokenize_partition, schema)


def _assign_queues(
    tokenized_docs: DataFrame, shares: Mapping[str, float], seq_length: int
) -> DataFrame:
    """Add each document's ``queue`` and ``position`` in it, plus the queue's ``size`` and per-round ``quantum``."""
    keyed_docs = tokenized_docs.withColumn(
        "queue", coalesce(concat(lit("="), "source"), lit(""))
    )
    queue_window = Window.partitionBy("queue")
    block_stats = keyed_docs.groupBy("queue", "block").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    block_offset = F.sum("tokens").over(queue_window.orderBy("block")) - col("tokens")
    block_stats = materialise(
        block_stats.withColumns(
            {"earlier": block_offset, "size": F.sum("tokens").over(queue_window)}
        ),
        "blocks",
    )

    has_explicit_share = col("queue").isin([f"={source}" for source in shares])
    unlisted_tokens = (
        block_stats.filter(~has_explicit_share).agg(F.sum("tokens")).first()[0] or 1
    )
    default_share = col("size") * (
        max(1 - sum(shares.values()), _MIN_REMAINING_SHARE) / unlisted_tokens
    )
    share = coalesce(
        *(when(col("source") == source, share) for source, share in shares.items()),
        default_share,
    )
    docs_with_stats = left_join_lookups(
        keyed_docs, Lookup(block_stats.drop("tokens"), ["queue", "block"])
    )
    return docs_with_stats.withColumns(
        {"position": col("earlier") + col("position"), "quantum": share * seq_length}
    )


def _split_into_rounds(packet_size: int) -> Column:
    """Split a document into an array of per-round chunks, each a struct of ``round``, ``start`` and ``tokens``."""
    position = col("position")
    queue_size = col("size")
    initial_deficit = (
        (pmod(xxhash64("queue"), lit(1 << 20)) + 0.5)
        / (1 << 20)
        * least(queue_size, lit(packet_size))
    )

    def schedule_packets(deficit: Column) -> Column:
        def get_round(packet_id: Column) -> Column:
            return ceil(
                (least((packet_id + 1) * packet_size, queue_size) - deficit)
                / col("quantum")
            )

        def build_chunks(first_packet_ids: Column) -> Column:
            def build_chunk(packet_id: Column, index: Column) -> Column:
                start = greatest(packet_id * packet_size - position, lit(0))
                end = coalesce(
                    get(first_packet_ids, index + 1) * packet_size - position,
                    "doc_tokens",
                )
                return struct(
                    get_round(packet_id).alias("round"),
                    start.alias("start"),
                    (end - start).alias("tokens"),
                )

            return transform(first_packet_ids, build_chunk)

        packet_ids = sequence(
            _int_div(position, packet_size),
            _int_div(position + col("doc_tokens") - 1, packet_size),
        )
        return let(
            F.filter(
                packet_ids,
                lambda n, index: (index == 0) | (get_round(n) != get_round(n - 1)),
            ),
            build_chunks,
        )

    return let(initial_deficit, schedule_packets)


def _compute_run_offsets(run_totals: DataFrame) -> DataFrame:
    """Compute each ``run``'s starting token offset with a distributed prefix sum over range partitions."""
    partitioned_runs = materialise(
        run_totals.repartitionByRange("run").withColumn("range", spark_partition_id()),
        "runs",
    )
    partition_totals = dict(
        sorted(partitioned_runs.groupBy("range").sum("tokens").collect())
    )
    base_offsets = accumulate(partition_totals.values(), initial=0)
    partition_offsets = create_summary_df(
        run_totals.sparkSession,
        zip(partition_totals, base_offsets),
        "range int, base long",
    )
    local_offset = F.sum("tokens").over(
        Window.partitionBy("range").orderBy("run")
    ) - col("tokens")
    return partitioned_runs.join(broadcast(partition_offsets), "range").select(
        "run", (col("base") + local_offset).alias("run_start")
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
