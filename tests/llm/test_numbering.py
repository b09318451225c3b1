"""Tests for distributed per-key row numbering."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number

from forecourt.llm import numbering
from forecourt.llm.numbering import with_row_numbers
from tests.llm.texts import collect_multiset
from tests.tuning import settings


@pytest.mark.parametrize("hot_key, hot_turn", [("7", "id"), ("NULL", "NULL")])
def test_hot_key_is_spread_across_partitions_and_matches_window_row_number(
    spark, unmerged, monkeypatch, hot_key, hot_turn
):
    skewed_df = spark.range(6_000).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 101) AS owner",
        f"if(id % 2 = 0, {hot_turn}, nullif(id % 13, 0)) AS turn",
    )
    original_carries = numbering._carries
    partition_sizes = []

    def spy_carries(df, *args):
        partition_sizes.extend(
            size for _, size in df.groupBy("_range").count().collect()
        )
        return original_carries(df, *args)

    monkeypatch.setattr(numbering, "_carries", spy_carries)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        },
    ):
        numbered_df = with_row_numbers(skewed_df, "owner", ["turn"], "number")
    assert collect_multiset(numbered_df) == collect_multiset(
        skewed_df.select(
            "*", row_number().over(Window.partitionBy("owner").orderBy("turn"))
        )
    )
    assert max(partition_sizes) < 1_500


def test_handles_empty_input(spark):
    assert with_row_numbers(spark.range(0), "id", [], "number").collect() == []
