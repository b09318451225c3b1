"""Tests that streaming jobs produce the same tables regardless of arrival order or crash point."""

from __future__ import annotations

import os
import shutil
import time
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt import Warehouse
from forecourt.operators import spreading
from forecourt.operators.outcomes import drop_report_dates
from forecourt.plans.listing_tables import get_distinct_new_listings
from forecourt.plans.publishing import publish_items
from forecourt.queries import streams
from forecourt.queries.standard import TRAINING_PERIOD
from forecourt.sources.daily_folders import overwrite_daily_partitions
from forecourt.sources.schemas import TABLES
from forecourt.sources.scratch import scratch_path
from forecourt.sources.tables import Table
from forecourt.sources.versions import VersionLog
from forecourt.streaming import counters, feeds, listings, predictions
from forecourt.streaming.feeds import run_until_caught_up, read_parquet_stream
from forecourt.streaming.ledgers import deduplicate_across_batches
from tests.comparing import assert_matches_sql
from tests.failures import stopping
from tests.messy import generate_messy_tables
from tests.rows import (
    to_arrow_table,
    make_counter_row,
    day,
    make_input_df,
    make_item_row,
    snapshot,
    collect_sorted_tuples,
    write_tables,
)

MESSY_TABLES = generate_messy_tables(seed=3)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return Warehouse(
        spark, write_tables(tmp_path_factory.mktemp("messy"), **MESSY_TABLES)
    )


@pytest.fixture
def stream_with_crashes(spark, tmp_path):
    """Return a runner that streams randomly ordered rows to a job in three micro-batches.

    The runner crashes the job just before, then just after, the second batch commits.
    The job must leave no streaming state or intermediate results behind.
    """

    def run(table_name, job, rows=None):
        rows = MESSY_TABLES[table_name] if rows is None else rows
        shuffled_rows = Random(0).sample(rows, len(rows))
        input_dir = tmp_path / "inbox"
        target_path = f"{tmp_path}/table"
        input_dir.mkdir()
        for batch_id in range(3):
            pq.write_table(
                to_arrow_table(table_name, shuffled_rows[batch_id::3]),
                input_dir / f"{batch_id}.parquet",
            )

        scratch_dir = Path(scratch_path(spark, "unused").removeprefix("file:")).parent
        initial_scratch_files = set(scratch_dir.rglob("*.parquet"))

        def run_stream():
            run_until_caught_up(
                job(
                    read_parquet_stream(
                        spark, str(input_dir), TABLES[table_name], batch_bytes=1
                    ),
                    target_path,
                )
            )

        for crash_after_commit in (False, True):
            with stopping(
                VersionLog,
                "commit",
                lambda *_, notes, **__: notes.get("batch") == 1,
                crash_after_commit,
            ):
                with pytest.raises(StreamingQueryException, match="Stop"):
                    run_stream()
        run_stream()
        assert Table(spark, target_path).notes()["batch"] == 2
        assert (
            set(scratch_dir.rglob("*.parquet")) == initial_scratch_files
            and not Path(target_path, "_checkpoint", "state").exists()
        )
        return Table(spark, target_path).read()

    return run


def test_cohort(warehouse, stream_with_crashes):
    cohort_df = stream_with_crashes("listing_snapshots", listings.collect_cohort)
    assert_matches_sql(cohort_df, streams.STREAM_LISTING_COHORT_SQL, warehouse.location)


def test_latest_counters(warehouse, stream_with_crashes):
    latest_df = stream_with_crashes("event_counters", counters.track_latest_counters)
    assert_matches_sql(
        latest_df, streams.STREAM_LATEST_COUNTERS_SQL, warehouse.location
    )


def test_daily_activity(warehouse, stream_with_crashes):
    activity_df = stream_with_crashes(
        "event_counters",
        partial(counters.track_daily_activity, market=warehouse.market),
    )
    assert_matches_sql(
        activity_df, streams.STREAM_DAILY_ACTIVITY_SQL, warehouse.location
    )


def test_outcomes(warehouse, stream_with_crashes):
    job = partial(
        counters.track_outcomes,
        listings=get_distinct_new_listings(warehouse, TRAINING_PERIOD),
        market=warehouse.market,
    )
    outcomes_df = drop_report_dates(stream_with_crashes("event_counters", job))
    assert_matches_sql(
        outcomes_df, streams.STREAM_LISTING_OUTCOMES_SQL, warehouse.location
    )


def test_prediction_items(warehouse, stream_with_crashes, tmp_path):
    job = partial(predictions.apply_items, rejects_path=f"{tmp_path}/rejects")
    store_df = stream_with_crashes("prediction_items", job)
    assert_matches_sql(
        store_df, streams.STREAM_PREDICTION_UPSERTS_SQL, warehouse.location
    )


def test_backfill_streams_daily_partitions_in_place(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    latest_table = Table(spark, f"{tmp_path}/latest")
    counters_df = make_input_df(
        spark,
        "event_counters",
        [make_counter_row("L", day_offset, 10 - day_offset) for day_offset in range(7)],
    )
    overwrite_daily_partitions(counters_df, warehouse.address("event_counters"))
    with stopping(feeds, "scratch_path"):
        feeds.backfill(
            warehouse,
            "event_counters",
            partial(counters.track_latest_counters, path=latest_table.path),
            8_000,
        )
    assert collect_sorted_tuples(
        latest_table.read(), "event_date", "partition_date", "running_total"
    ) == [(day(6), day(6), 4)]
    assert latest_table.notes()["batch"] > 0


def test_missing_checkpoint_raises_instead_of_skipping_batches(spark, tmp_path):
    def ingest_snapshot(reference, table_path):
        (input_dir := tmp_path / reference).mkdir(exist_ok=True)
        pq.write_table(
            to_arrow_table("listing_snapshots", [snapshot(reference)]),
            input_dir / "0.parquet",
        )
        run_until_caught_up(
            listings.collect_cohort(
                read_parquet_stream(spark, str(input_dir), TABLES["listing_snapshots"]),
                str(table_path),
            )
        )

    ingest_snapshot("first", tmp_path / "table")
    shutil.copytree(
        tmp_path / "table",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_checkpoint"),
    )
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="fed from another checkpoint"
        ):
            ingest_snapshot("second", tmp_path / "copy")


def test_reads_late_arriving_file_with_old_modification_time(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target_path = f"{tmp_path}/table"
    input_dir.mkdir()
    for reference, age_in_days in (("fresh", 0), ("delayed", 60)):
        pq.write_table(
            to_arrow_table("listing_snapshots", [snapshot(reference)]),
            input_dir / f"{reference}.parquet",
        )
        os.utime(
            input_dir / f"{reference}.parquet",
            (time.time() - age_in_days * 86_400,) * 2,
        )
        run_until_caught_up(
            listings.collect_cohort(
                read_parquet_stream(spark, str(input_dir), TABLES["listing_snapshots"]),
                target_path,
            )
        )
    assert collect_sorted_tuples(Table(spark, target_path).read(), "reference") == [
        ("delayed",),
        ("fresh",),
    ]


def test_deduplication_is_idempotent_on_replay_and_prunes_month_partitions(
    spark, tmp_path
):
    def deduplicate_batch(batch_id, *rows):
        batch_df = spark.createDataFrame(
            [(key, day(day_offset)) for key, day_offset in rows], "key string, on date"
        )
        return collect_sorted_tuples(
            deduplicate_across_batches(batch_df, "on", str(tmp_path), batch_id)
        )

    assert deduplicate_batch(0) == []
    assert deduplicate_batch(1, (None, 0), (None, 0), ("a", 60)) == [
        (None, day(0)),
        ("a", day(60)),
    ]
    # Corrupt a file in another month so the read fails unless its partition is pruned.
    next(tmp_path.glob("month=2024-03-01/*.parquet")).write_bytes(b"not parquet")
    for _ in range(2):
        assert deduplicate_batch(2, (None, 0), ("a", 0)) == [("a", day(0))]
    assert pq.read_table(tmp_path / "month=2024-01-01").num_rows == 2


def test_deduplication_writes_large_batch_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spreading, "TASK_ROWS", 200)

    def make_batch_df(num_rows):
        return spark.range(num_rows).selectExpr(
            "if(id % 3 = 0, null, id) AS key", "date '2024-01-05' AS on"
        )

    assert (
        deduplicate_across_batches(make_batch_df(3_000), "on", str(tmp_path), 0).count()
        == 2_001
    )
    deduplicated_df = deduplicate_across_batches(
        make_batch_df(6_000), "on", str(tmp_path), 1
    )
    assert sorted(key for key, _ in deduplicated_df.collect()) == [
        key for key in range(3_000, 6_000) if key % 3
    ]
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.glob("*/*.parquet"))
        <= 200
    )


def test_late_item_does_not_overwrite_newer_item_and_rejects_are_deduplicated(
    spark, stream_with_crashes, tmp_path
):
    publish_items(
        make_input_df(spark, "prediction_items", [make_item_row(1, "a", 5)]),
        f"{tmp_path}/table",
        f"{tmp_path}/none",
    )
    incoming_rows = [
        make_item_row(2, "a", 4),
        make_item_row(3, "b", 1),
        *[make_item_row(4, "b", 9, "error")] * 4,
    ]
    job = partial(predictions.apply_items, rejects_path=f"{tmp_path}/rejects")
    assert collect_sorted_tuples(
        stream_with_crashes("prediction_items", job, incoming_rows),
        "reference",
        "put_id",
    ) == [("a", 1), ("b", 3)]
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/rejects").read(), "put_id", "reason"
    ) == [(4, "bad_value")]
