"""Distinguish the first occurrence of each text unit in a corpus from its later duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.corpus import join_on_row_key, select_keyed_texts
from forecourt.session import get_shuffle_partitions
from forecourt.sources.scratch import materialise, workspace

_BUCKETS_PER_TASK = 16


def select_ranked_texts(docs: DataFrame, rank: Column | str | None) -> DataFrame:
    """Select ``row``, ``text`` and ``rank``. Document priority is by ``rank`` (nulls last), then by id."""
    if rank is None:
        return select_keyed_texts(docs, lit(0).alias("rank"))
    rank_col = col(rank) if isinstance(rank, str) else rank
    return select_keyed_texts(
        docs,
        struct(rank_col.isNull().alias("missing"), rank_col.alias("value")).alias(
            "rank"
        ),
    )


def find_duplicate_occurrences(units: DataFrame) -> DataFrame:
    """Return the units whose digest occurred earlier, with its ``first`` position (``rank``, ``row``, ``start``).

    ``units`` has ``rank``, ``row``, ``start``, ``end`` and ``digest``, and is shuffled once, by digest.
    For a digest too frequent for one task, the first position is computed by aggregation instead, and
    its units are salted across all tasks.
    """
    position = col("place")
    units = materialise(units, "units").withColumn(
        "place", struct("rank", "row", "start")
    )
    skewed_digests = broadcast(_find_skewed_digests(units))
    joined = units.drop("rank", "row", "start").join(skewed_digests, "digest", "left")
    salt = when(col("first").isNotNull(), F.hash(position))
    with_first = joined.withColumn(
        "first",
        coalesce("first", F.min(position).over(Window.partitionBy("digest", salt))),
    )
    return (
        with_first.filter(position != col("first")).select("place.*", "*").drop("place")
    )


def with_duplicate_spans(texts: DataFrame, units: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` and ``repeats``, the ``start`` and ``end`` of its duplicate units.

    ``repeats`` is sorted, and is null for documents without duplicates.
    """
    duplicate_spans = sort_array(collect_list(struct("start", "end"))).alias("repeats")
    with workspace(texts.sparkSession) as materialise_result:
        per_document = materialise_result(
            find_duplicate_occurrences(units).groupBy("row").agg(duplicate_spans),
            "repeats",
        )
    return join_on_row_key(texts, per_document, "left").select(
        "row.doc_id", "text", "repeats"
    )


def _find_skewed_digests(units: DataFrame) -> DataFrame:
    """Return the ``first`` position of each ``digest`` that has more units than an average shuffle partition.

    The result has fewer rows than there are partitions. A skewed digest also makes its hash bucket skewed, so
    buckets are counted first, which shuffles very little and leaves few digests to count individually.
    """
    n_partitions = get_shuffle_partitions(units.sparkSession)
    is_skewed = col("count") > units.count() / n_partitions
    bucketed = units.withColumn(
        "bucket", pmod(xxhash64("digest"), lit(_BUCKETS_PER_TASK * n_partitions))
    )
    candidates = bucketed.join(
        broadcast(bucketed.groupBy("bucket").count().filter(is_skewed)),
        "bucket",
        "left_semi",
    )
    digest_counts = candidates.groupBy("digest").agg(
        count("*").alias("count"), F.min("place").alias("first")
    )
    return digest_counts.filter(is_skewed).select("digest", "first")
