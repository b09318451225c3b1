"""Exact deduplication: keep the smallest id among texts that are equal after whitespace normalisation.

Documents are grouped by a 128-bit content hash, and the texts within each group are compared byte by
byte, so a hash collision can never drop a document. Everything runs in Spark SQL.

Normalisation collapses each run of ASCII whitespace to one space and treats a null text as empty. Exactly
one row is kept per distinct text, even among fully duplicate rows. A null id is kept only if its group has
no non-null id. The content hash is the first ``hash_bytes`` of the SHA-256; its width affects how many
texts are compared, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from forecourt.llm.corpus import (
    join_on_row_key,
    select_keyed_records,
    select_keyed_texts,
)
from forecourt.session import get_shuffle_partitions
from forecourt.sources.scratch import materialise

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<!\x20))"


def exact_duplicates(docs: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Report duplicates per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Most documents have a unique hash and need no further check. Only the remaining texts are compared.
    """
    texts = select_keyed_texts(docs)
    hash_groups = (
        _with_content_hashes(texts, hash_bytes)
        .groupBy("content_hash")
        .agg(
            F.min("row").alias("row"),
            F.min("text_sha256").alias("text_sha256"),
            count("*").alias("group_size"),
        )
    )
    singletons = materialise(
        hash_groups.filter(col("group_size") == 1).drop("content_hash"), "alone"
    )

    candidates = texts.select("row").join(singletons.hint("merge"), "row", "left_anti")
    resolved = _resolve_hash_collisions(
        _with_content_hashes(
            join_on_row_key(texts, candidates, "left_semi"), hash_bytes
        )
    )
    return resolved.unionByName(singletons.withColumn("keeper", col("row"))).select(
        "row.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("keeper")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Return the rows that :func:`exact_duplicates` keeps, with all columns, using one scan and one shuffle.

    Spark also applies the rank limit before the shuffle, so even a huge group shuffles only one row per task.
    """
    dedup_window = Window.partitionBy("content_hash", "text").orderBy("row")
    ranked = _with_content_hashes(select_keyed_records(docs), hash_bytes).withColumn(
        "rank", row_number().over(dedup_window)
    )
    return ranked.filter(col("rank") == 1).select("record.*")


def _with_content_hashes(texts: DataFrame, hash_bytes: int) -> DataFrame:
    """Normalise the ``text``, and add its ``text_sha256`` and its ``content_hash``."""
    normalised = texts.withColumn(
        "text", regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
    ).select("*", _sha256())
    return normalised.withColumn(
        "content_hash", unhex(substring("text_sha256", 1, 2 * hash_bytes))
    )


def _sha256() -> Column:
    return sha2("text", 256).alias("text_sha256")


def _resolve_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Split hash groups by exact text and map each ``row`` to its group's canonical row, ``keeper``.

    A single group may hold a third of the corpus. Rows are therefore salted across all tasks and compared
    locally, and only one representative per salt and text goes on to the global comparison.
    """
    salt = pmod(xxhash64("row"), lit(get_shuffle_partitions(candidates.sparkSession)))
    salted_window = Window.partitionBy("content_hash", "salt", "text")
    with_representatives = candidates.withColumn("salt", salt).withColumns(
        {
            "lead": F.min("row").over(salted_window),
            "followers": count("*").over(salted_window),
        }
    )

    text_window = Window.partitionBy("content_hash", "text")
    canonical_mapping = with_representatives.filter(col("row") == col("lead")).select(
        "lead",
        F.min("lead").over(text_window).alias("keeper"),
        F.sum("followers").over(text_window).alias("group_size"),
        _sha256(),
    )
    return (
        with_representatives.select("row", "lead")
        .join(canonical_mapping.hint("merge"), "lead")
        .drop("lead")
    )
