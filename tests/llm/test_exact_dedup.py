"""Tests for exact deduplication."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from forecourt.llm import queries
from forecourt.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.comparing import assert_matches_sql
from tests.llm.texts import collect_multiset, make_documents_df
from tests.tuning import settings

LONG_TEXT = "word\n" * 400_000

EDGE_CASE_DOCS = [
    *((7, "a b"), (3, "a \t\r\n b"), (9, "a\vb"), (None, "a  b")),
    *((4, " a b"), (5, "a b"), (6, "A b")),
    *((11, None), (10, ""), (12, " "), (13, "\n\f")),
    *((20, "twice"), (20, "twice"), (20, "same id"), (None, "no id"), (None, "no id")),
    *((-1, LONG_TEXT), (-2, LONG_TEXT.replace("\n", " ")), (-3, LONG_TEXT + "!")),
]


def test_handles_edge_case_rows(spark, at_any_size):
    assert collect_multiset(
        exact_duplicates(make_documents_df(spark, EDGE_CASE_DOCS)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == Counter(
        [
            *((7, 3, 4, False), (3, 3, 4, True), (9, 3, 4, False), (None, 3, 4, False)),
            *((4, 4, 1, True), (5, 5, 1, True), (6, 6, 1, True)),
            *(
                (11, 10, 2, False),
                (10, 10, 2, True),
                (12, 12, 2, True),
                (13, 12, 2, False),
            ),
            *(
                (20, 20, 2, True),
                (20, 20, 2, False),
                (20, 20, 1, True),
                (None, None, 2, True),
                (None, None, 2, False),
            ),
            *((-1, -2, 2, False), (-2, -2, 2, True), (-3, -3, 1, True)),
        ]
    )


@pytest.mark.parametrize("hash_bytes", [0, 1])
def test_hash_collisions_do_not_merge_distinct_texts(spark, hash_bytes):
    rows = [(doc_id, f"text {doc_id % 400}") for doc_id in range(500)]
    actual = collect_multiset(
        exact_duplicates(make_documents_df(spark, rows), hash_bytes),
        "doc_id",
        "keep_id",
        "text_sha256",
    )
    assert actual == Counter(
        (doc_id, doc_id % 400, sha256(text.encode()).hexdigest())
        for doc_id, text in rows
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = make_documents_df(
        spark,
        [(2, "a b", "x"), (1, "a\nb", "z"), (1, "a\nb", "y"), (None, None, None)],
        partitions=1,
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_multiset(deduped_df, "doc_id", "text", "source", "row") == Counter(
        [(1, "a\nb", "z", "row"), (None, None, None, "row")]
    )


@pytest.mark.parametrize("hash_bytes", [0, 16])
def test_drop_duplicates_matches_duplicate_report(spark, hash_bytes):
    deduped_df = drop_exact_duplicates(
        make_documents_df(spark, EDGE_CASE_DOCS), hash_bytes
    )
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (3, 4, 5, 6, 10, 12, 20, 20, None, -2, -3)
    )


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates])
def test_handles_empty_input(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_skewed_duplicate_group_is_spread_across_partitions(spark, unmerged):
    text = when(col("id") % 3 == 0, "the same").otherwise(col("id").cast("string"))
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        report_df = exact_duplicates(
            spark.range(9_000).select(col("id").alias("doc_id"), text.alias("text"))
        )
        partition_counts = (
            report_df.where("group_size = 3000 AND keep_id = 0")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(count for _, count in partition_counts)
        == 3_000
        > 3 * max(count for _, count in partition_counts)
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, data_dir), queries.EXACT_DUPLICATES_SQL, data_dir
    )


def test_plan_has_no_python_operators(spark, data_dir, plans_of):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD",
        plans_of(queries.exact_dedup, spark, data_dir),
    )
