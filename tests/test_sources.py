"""Tests for stored tables, CSV files, daily partitions, the catalog, databases, item stores and stored queries."""

from __future__ import annotations

import csv
import gzip
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, when
from forecourt.plans.publishing import publish_items, push_latest_items
from forecourt.plans.scoring import load_lines
from forecourt.plans.validation import validate_sources
from forecourt.session import run_concurrently
from forecourt.sources import catalog
from forecourt.sources.daily_folders import (
    overwrite_daily_partitions,
    read_daily_partitions,
)
from forecourt.sources.item_stores import FolderStore
from forecourt.sources.schemas import EVENT_COUNTERS, VEHICLES, SchemaMismatchError
from forecourt.sources.scoring_files import read_lines
from forecourt.sources.scratch import get_checkpoint_folder, materialise, workspace
from forecourt.sources.stored_queries import run_query
from forecourt.sources.tables import KeyedTable, Table
from forecourt.sources.warehouse import CatalogWarehouse
from tests.messy import VALID_CSV_LINE, CSV_HEADER
from tests.rows import (
    to_arrow_table,
    make_counter_row,
    days,
    make_input_df,
    make_item_row,
    collect_sorted_tuples,
)
from tests.tuning import settings


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value int")


def inject_failure_on_key(df, key):
    return df.withColumn(
        "value",
        when(col("key") == key, raise_error("disk full")).otherwise(col("value")),
    )


class TestTables:
    def test_failed_write_preserves_existing_rows(self, spark, pairs, tmp_path):
        table = KeyedTable(spark, str(tmp_path), ["key"])
        table.replace(pairs(("a", 1)), version=1)
        for write in (table.replace, table.upsert):
            with pytest.raises(Exception, match="disk full"):
                write(inject_failure_on_key(pairs(("a", 2), ("b", 3)), "b"), version=2)
        assert (collect_sorted_tuples(table.read()), table.notes()) == (
            [("a", 1)],
            {"version": 1},
        )

    def test_reader_keeps_snapshot_after_replace(self, spark, pairs, tmp_path):
        table = Table(spark, f"{tmp_path}/with space")
        snapshot_df = table.replace(pairs(("a", 1)))
        assert collect_sorted_tuples(table.replace(pairs())) == []
        assert collect_sorted_tuples(snapshot_df) == [("a", 1)]
        assert [
            collect_sorted_tuples(spark.read.parquet(folder))
            for folder in table.versions.superseded()
        ] == [[("a", 1)]]

    def test_delete_keeps_rows_where_condition_is_null(self, spark, pairs, tmp_path):
        table = Table(spark, str(tmp_path))
        table.replace(pairs(("true", 1), ("false", 2), ("null", None)))
        for condition in ("value = 1", col("value") == 1):
            assert collect_sorted_tuples(table.delete_where(condition), "key") == [
                ("false",),
                ("null",),
            ]

    @pytest.mark.parametrize("compact_after, layers", [(16, 3), (2, 1)])
    def test_upserts_replace_whole_rows(
        self, spark, pairs, tmp_path, compact_after, layers
    ):
        table = KeyedTable(spark, str(tmp_path), ["key"], compact_after, buckets=1)
        table.upsert(pairs(("a", 1), ("b", 2), (None, 0)), first=True)
        table.upsert(pairs(("b", 3), ("c", 4)).select("value", "key"))
        table.upsert(pairs(("c", None), (None, 5)))
        table.upsert(pairs())
        assert collect_sorted_tuples(Table(spark, str(tmp_path)).read()) == [
            (None, 5),
            ("a", 1),
            ("b", 3),
            ("c", None),
        ]
        assert (len(table.versions.current()["folders"]), table.notes()) == (
            layers,
            {"first": True},
        )

    @pytest.mark.parametrize("change", ["upsert", "merge", "delete", "compact"])
    def test_commit_conflict_preserves_changes_from_both_writers(
        self, spark, pairs, tmp_path, monkeypatch, change
    ):
        table = KeyedTable(
            spark,
            str(tmp_path),
            ["key"],
            compact_after=1 if change == "compact" else 16,
        )
        table.upsert(pairs(("a", 1), ("b", 2)))
        original_commit = table.versions.commit
        call_counter = count()

        def commit_after_concurrent_write(*args, **kwargs):
            if next(call_counter) == (change == "compact"):
                KeyedTable(spark, str(tmp_path), ["key"]).upsert(
                    pairs(("b", 20), ("rival", 0))
                )
            original_commit(*args, **kwargs)

        monkeypatch.setattr(table.versions, "commit", commit_after_concurrent_write)
        if change == "merge":
            table.merge(
                lambda lookup, _: (
                    lookup(pairs(("b", None))).withColumn("value", col("value") + 1),
                    {},
                )
            )
        elif change == "delete":
            table.delete_where("key = 'a'")
        else:
            table.upsert(pairs(("a", 10)))
        expected = {"merge": [("a", 1), ("b", 21)], "delete": [("b", 20)]}.get(
            change, [("a", 10), ("b", 20)]
        )
        assert collect_sorted_tuples(table.read()) == [*expected, ("rival", 0)]

    def test_merge_filters_to_requested_keys_before_combining_layers(
        self, spark, pairs, tmp_path, capsys
    ):
        table = KeyedTable(spark, str(tmp_path), ["key"])
        table.upsert(pairs(("a", 1), ("b", 2), ("c", 3), ("d", 4), (None, 5)))
        table.upsert(pairs(("b", 20), ("z", 26)))

        def check_lookup(lookup, _):
            matched_df = lookup(pairs(("b", 0), ("d", 0), ("e", 0), (None, 0)))
            matched_df.explain("formatted")
            assert collect_sorted_tuples(matched_df) == [(None, 5), ("b", 20), ("d", 4)]

        table.merge(check_lookup)
        plan = capsys.readouterr().out
        assert plan.count("GreaterThanOrEqual(key,b),LessThanOrEqual(key,e)") == 2
        assert plan.index("Exchange") < plan.index("BroadcastHashJoin LeftSemi")

    def test_upsert_rejects_duplicate_keys_and_schema_or_key_mismatch(
        self, spark, pairs, tmp_path
    ):
        table = KeyedTable(spark, str(tmp_path), ["key"])
        table.upsert(pairs(("a", 1)))
        with pytest.raises(ValueError, match="'b'.* more than once"):
            table.upsert(pairs(("b", 1), ("b", 2)))
        with pytest.raises(ValueError, match="holds struct"):
            table.upsert(pairs(("b", 1)).withColumn("value", lit("text")))
        with pytest.raises(ValueError, match="is keyed by"):
            KeyedTable(spark, str(tmp_path), ["value"]).upsert(pairs(("b", 1)))
        assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_materialise_writes_to_checkpoint_folder(spark, pairs):
    files = materialise(pairs(("a", 1))).inputFiles()
    assert files and all(
        get_checkpoint_folder(spark).removeprefix("file:") in file_uri
        for file_uri in files
    )


def test_workspace_deletes_only_its_own_intermediate_results(spark, pairs):
    outer_df = materialise(pairs(("a", 1)))
    with workspace(spark) as retain:
        (inner_df,) = run_concurrently(spark, lambda: materialise(outer_df))
        retained_df = retain(inner_df, "kept")
        files = inner_df.inputFiles()
    assert files and not any(
        Path(file_uri.removeprefix("file:")).exists() for file_uri in files
    )
    assert (
        collect_sorted_tuples(retained_df)
        == collect_sorted_tuples(outer_df)
        == [("a", 1)]
    )


class TestScoringFiles:
    def test_line_numbers_are_continuous_across_file_splits(self, spark, tmp_path):
        for name in ("a", "b"):
            (tmp_path / f"{name}.csv").write_text(
                "".join(f"{name}{line_no}\n" for line_no in range(1, 301))
            )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
            lines_df = read_lines(spark, str(tmp_path))
        rows = lines_df.collect()
        assert len({row.line_id for row in rows}) == len(rows) == 600
        assert all(
            row.line_text == f"{Path(row.file_name).stem}{row.line_no}" for row in rows
        )

    def test_invalid_lines_are_quarantined_with_line_numbers(self, spark, tmp_path):
        # These malformed lines are synthetic test data.
        invalid_lines = {
            'N2,"cut': "bad_shape",
            VALID_CSV_LINE.replace("N1", ""): "no_reference",
            VALID_CSV_LINE + "x": "bad_value",
        }
        (tmp_path / "new.csv").write_text(
            "\n".join([CSV_HEADER, VALID_CSV_LINE, *invalid_lines])
        )
        load_result = load_lines(
            read_lines(spark, f"{tmp_path}/new.csv"), f"{tmp_path}/loaded"
        )
        assert collect_sorted_tuples(
            load_result.listings, "zip_code", "vehicle_version", "price"
        ) == [("01250", '1.4 "GT", long', 9500.5)]
        assert collect_sorted_tuples(
            load_result.quarantine, "line_no", "line_text", "status"
        ) == [
            (line_no, *entry)
            for line_no, entry in enumerate(invalid_lines.items(), start=3)
        ]

    def test_swapped_header_columns_quarantine_entire_file(self, spark, tmp_path):
        swapped_header = CSV_HEADER.replace(
            "vehicle_mileage,vehicle_year", "vehicle_year,vehicle_mileage"
        )
        quoted_header = '﻿"' + CSV_HEADER.replace(",", '","') + '"'
        for name, header in (("swapped", swapped_header), ("quoted", quoted_header)):
            (tmp_path / f"{name}.csv").write_text(f"{header}\n{VALID_CSV_LINE}")
        load_result = load_lines(
            read_lines(spark, f"{tmp_path}/*.csv"), f"{tmp_path}/loaded"
        )
        assert load_result.listings.count() == 1
        assert [
            (Path(name).stem, status)
            for name, status in collect_sorted_tuples(
                load_result.quarantine, "file_name", "status"
            )
        ] == [("swapped", "bad_header")]


def test_overwrite_replaces_only_loaded_partitions_and_read_prunes_by_period(
    spark, tmp_path
):
    overwrite_daily_partitions(
        make_input_df(
            spark,
            "event_counters",
            [make_counter_row("first", day_offset, 1) for day_offset in (0, 1, 1, 30)],
        ),
        str(tmp_path),
    )
    overwrite_daily_partitions(
        make_input_df(
            spark,
            "event_counters",
            [make_counter_row("second", day_offset, 1) for day_offset in (1, 2)],
        ),
        str(tmp_path),
    )
    # Corrupt a file outside the period so the read fails unless its partition is pruned.
    next(tmp_path.glob("year=2024/month=02/*/*.parquet")).write_bytes(b"not parquet")
    counters_df = read_daily_partitions(
        spark, str(tmp_path), EVENT_COUNTERS, days(0, 2)
    )
    assert collect_sorted_tuples(counters_df, "month", "day", "classified_ref") == [
        ("01", "10", "first"),
        ("01", "11", "second"),
        ("01", "12", "second"),
    ]


def test_catalog_tables_support_insert_by_name_and_warehouse_reads(spark, tmp_path):
    vehicles_df = make_input_df(spark, "vehicles", [{"vehicle_id": 1, "nb_options": 2}])
    catalog.create_database(spark, "lifecycle", str(tmp_path))
    for columns in (VEHICLES.names, VEHICLES.names[::-1]):
        catalog.create_table(spark, "lifecycle.vehicles", VEHICLES)
        catalog.insert_rows("lifecycle.vehicles", vehicles_df.select(*columns))
    with pytest.raises(ValueError, match="has the columns"):
        catalog.insert_rows("lifecycle.vehicles", vehicles_df.drop("options"))
    assert (
        collect_sorted_tuples(
            CatalogWarehouse(spark, "spark_catalog.lifecycle")["vehicles"]
        )
        == [(1, 2, None, None)] * 2
    )

    for _ in range(2):
        catalog.drop_table(spark, "lifecycle.vehicles")
    catalog.drop_database(spark, "lifecycle")
    assert not spark.catalog.databaseExists("lifecycle")


class TestPublishing:
    def test_upserts_valid_items_and_rejects_invalid_items(self, spark, tmp_path):
        paths = f"{tmp_path}/store", f"{tmp_path}/rejects"
        publish_items(
            make_input_df(
                spark,
                "prediction_items",
                [make_item_row(1, "a", 0), make_item_row(2, "b", 0)],
            ),
            *paths,
        )
        valid_rows = [
            make_item_row(3, "b", 2, model=None),
            make_item_row(4, "b", 1),
            make_item_row(5, "c", 1),
            make_item_row(6, "c", 1),
        ]
        invalid_rows = [
            make_item_row(7, "a", 3, "2,5"),
            make_item_row(8, "", 3),
            make_item_row(9, None, 3, None),
        ]
        batch_df = make_input_df(spark, "prediction_items", valid_rows + invalid_rows)

        published_df = publish_items(batch_df, *paths)
        assert collect_sorted_tuples(
            published_df, "reference", "put_id", "model_name", "outcome"
        ) == [
            ("a", 1, "m", "kept"),
            ("b", 3, None, "replaced"),
            ("c", 6, "m", "inserted"),
        ]
        rejects_df = Table(spark, paths[1]).read()
        assert collect_sorted_tuples(rejects_df, "put_id", "reason") == [
            (7, "bad_value"),
            (8, "no_reference"),
            (9, "no_reference"),
        ]
        assert collect_sorted_tuples(
            publish_items(batch_df, *paths).drop("outcome")
        ) == collect_sorted_tuples(published_df.drop("outcome"))

    def test_preserves_rejects_from_earlier_batches(self, spark, tmp_path):
        for batch in (
            [make_item_row(1, None, 0)],
            [make_item_row(2, "a", 1, "error")] * 2,
            [make_item_row(1, None, 0)],
        ):
            publish_items(
                make_input_df(spark, "prediction_items", batch),
                f"{tmp_path}/store",
                f"{tmp_path}/rejects",
            )
        rejects_df = Table(spark, f"{tmp_path}/rejects").read()
        assert collect_sorted_tuples(rejects_df, "put_id", "reason") == [
            (1, "no_reference"),
            (2, "bad_value"),
        ]

    def test_failed_push_raises_and_retries_are_idempotent(self, spark, tmp_path):
        store = FolderStore(spark, f"{tmp_path}/item store", "reference")
        initial_df = make_input_df(
            spark,
            "prediction_items",
            [make_item_row(1, "a", 0, "1"), make_item_row(2, "b", 0, "2")],
        )
        push_latest_items(initial_df, store.writer())
        open_writer = store.writer()

        @contextmanager
        def open_failing_writer():
            with open_writer() as put:
                yield lambda record: (
                    put(record) if record["reference"] != "c" else 1 / 0
                )

        updates_df = make_input_df(
            spark,
            "prediction_items",
            [make_item_row(3, "b", 1, "3", model=None), make_item_row(4, "c", 1, "4")],
        )
        with pytest.raises(Exception, match="ZeroDivisionError"):
            push_latest_items(updates_df, open_failing_writer)
        for _ in range(2):
            push_latest_items(updates_df, store.writer())
            assert dict(store.read().collect()) == {
                "a": {"reference": "a", "model_name": "m", "final_prediction": "1"},
                "b": {"reference": "b", "final_prediction": "3"},
                "c": {"reference": "c", "model_name": "m", "final_prediction": "4"},
            }


def test_query_parameters_are_bound_not_interpolated(warehouse_with):
    # Synthetic SQL injection payload.
    payload = "x' OR '1' = '1"
    warehouse = warehouse_with(
        vehicles=[
            {"vehicle_id": 1, "options": "{}"},
            {"vehicle_id": 2, "options": payload},
        ]
    )
    statement = "SELECT vehicle_id FROM vehicles WHERE options = :wanted"
    assert collect_sorted_tuples(
        run_query(warehouse, statement, {"wanted": payload})
    ) == [(2,)]
    assert collect_sorted_tuples(
        run_query(
            warehouse,
            "SELECT vehicle_id FROM VEHICLES WHERE options IN ('{}', ':wanted')",
        )
    ) == [(1,)]
    with pytest.raises(AnalysisException, match="wanted"):
        run_query(warehouse, statement, {"other": 1})


def test_validation_reports_missing_columns_and_type_mismatches(
    warehouse_with, tmp_path
):
    warehouse = warehouse_with()
    mismatched_table = (
        to_arrow_table("vehicles", [])
        .drop_columns("nb_options")
        .rename_columns({"options": "nb_options"})
    )
    pq.write_table(mismatched_table, warehouse.address("vehicles"))
    with pytest.raises(
        SchemaMismatchError,
        match="vehicles: nb_options should be int but is string; options .* missing",
    ):
        validate_sources(warehouse, str(tmp_path))
