"""Tests that partition sizes stay bounded as the event counters table grows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import broadcast, explode, lit

from forecourt.operators import spreading
from forecourt.operators.events import compute_daily_increments
from tests.rows import make_counter_row, make_input_df, collect_sorted_tuples

TASK_ROWS = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(spreading, "TASK_ROWS", TASK_ROWS)


def max_partition_rows(df):
    return max(df.rdd.glom().map(len).collect())


def test_daily_increments_partition_count_scales_with_input_size(spark):
    key_exprs = (
        "string(id % 2000) AS classified_ref",
        "date_add(date '2024-01-01', int(id / 2000)) AS date_snapshot",
    )
    counters_df = spark.range(6_000).selectExpr(
        *key_exprs, "5 + 5 * floor(id / 2000) AS nb_occurence_total"
    )
    superseded_df = counters_df.filter("classified_ref = '7'").withColumn(
        "nb_occurence_total", explode(lit([*range(5)] * 99))
    )
    defaults_df = make_input_df(
        spark, "event_counters", [make_counter_row("a", 0, 1)]
    ).drop(*counters_df.columns)
    increments_df = compute_daily_increments(
        counters_df.union(superseded_df).crossJoin(broadcast(defaults_df))
    )
    actual = collect_sorted_tuples(
        increments_df, "classified_ref", "event_date", "running_total", "increment"
    )
    assert actual == collect_sorted_tuples(counters_df.withColumn("increment", lit(5)))
    assert max_partition_rows(increments_df) < 2 * TASK_ROWS


def test_skewed_key_is_deduplicated_before_shuffle(spark):
    df = spark.range(6_000).selectExpr("if(id % 2 = 0, id, null) AS key")
    repartitioned_df = spreading.repartition_by_key(
        df, ["key"], lambda skewed_df: skewed_df.distinct()
    )
    assert repartitioned_df.count() == repartitioned_df.distinct().count() == 3_001
    assert max_partition_rows(repartitioned_df) < 2 * TASK_ROWS
