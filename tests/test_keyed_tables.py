"""Tests for incremental keyed table writes and for reconciling the prediction store with current listings."""

from __future__ import annotations

import csv
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from forecourt.plans.publishing import (
    get_prediction_store,
    publish_items,
    reconcile_store,
)
from forecourt.sources.files import Folder
from forecourt.sources.schemas import SCORING_FIELDS
from forecourt.sources.tables import KeyedTable, Table
from forecourt.sources.versions import VersionLog
from tests.failures import Stop, stopping
from tests.rows import (
    days,
    make_input_df,
    make_item_row,
    money,
    snapshot,
    collect_sorted_tuples,
)

INITIAL_VALUES = dict.fromkeys(range(400), 0)


@pytest.fixture
def rows(spark):
    return lambda values: spark.createDataFrame(
        list(values.items()), "key long, value int"
    )


@pytest.fixture
def table(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    table.upsert(rows(INITIAL_VALUES))
    return table


def get_input_files(rows):
    return {Path(uri.removeprefix("file:")) for uri in rows.inputFiles()}


@contextmanager
def unreadable(files):
    """Temporarily corrupt the files so that any attempt to read them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_single_key_change_does_not_read_or_rewrite_other_buckets(table, rows):
    bucket_files = {
        file
        for file in get_input_files(table.find(rows({7: None})))
        if file.is_relative_to(table.path)
    }
    other_files = get_input_files(table.read()) - bucket_files
    assert (len(bucket_files), len(other_files)) == (1, 7)

    with unreadable(other_files):
        table.upsert(rows({7: 1}))
        assert len(get_input_files(table.read()) - other_files) == 2
        table.merge(
            lambda find, _: (
                find(rows({7: None})).withColumn("value", col("value") + 1),
                {},
            )
        )
        compacted_files = get_input_files(table.read()) - other_files
        assert len(compacted_files) == 1 and compacted_files != bucket_files
        assert collect_sorted_tuples(
            table.find(rows({7: None}).selectExpr("int(key) AS key"))
        ) == [(7, 2)]
        table.delete_keys(rows({7: None}))
    assert other_files < get_input_files(table.read())
    assert dict(collect_sorted_tuples(table.read())) == {
        key: 0 for key in INITIAL_VALUES if key != 7
    }


def test_small_upserts_across_all_buckets_do_not_read_or_rewrite_base_files(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2, buckets=4)
    expected = {}

    def upsert(keys, offset):
        updates = {key: key + offset for key in keys}
        table.upsert(rows(updates))
        expected.update(updates)

    upsert(range(20_000), 0)
    base_files = get_input_files(table.read())
    with unreadable(base_files):
        for batch_id in range(1, 5):
            upsert(range(batch_id * 5_000, batch_id * 5_000 + 20_000, 500), batch_id)
            assert len(get_input_files(table.read()) - base_files) == 4
    assert base_files < get_input_files(table.read())
    assert collect_sorted_tuples(table.read()) == sorted(expected.items())

    upsert(range(10_000), 5)
    assert len(get_input_files(table.read())) == 4 and not base_files & get_input_files(
        table.read()
    )
    assert collect_sorted_tuples(table.read()) == sorted(expected.items())


def test_delete_keys_handles_empty_input_all_keys_and_null_key(
    spark, table, rows, as_if_large
):
    table.upsert(rows({None: 1, 3: 1}))
    version = table.versions.current()
    table.delete_keys(rows({}))
    assert table.versions.current() == version
    assert collect_sorted_tuples(table.find(rows({None: 0, 3: 0, 999: 0}))) == [
        (None, 1),
        (3, 1),
    ]

    table.delete_keys(table.read())
    assert (
        collect_sorted_tuples(Table(spark, table.path).read())
        == collect_sorted_tuples(table.find(rows({3: 0})))
        == []
    )
    table.upsert(rows({3: 5}))
    assert collect_sorted_tuples(table.read()) == [(3, 5)]


def test_oversized_buckets_are_split_despite_concurrent_write(
    spark, table, rows, monkeypatch
):
    original_commit = table.versions.commit
    call_counter = count()

    def commit_after_concurrent_write(*args, **kwargs):
        if not next(call_counter):
            KeyedTable(spark, table.path, ["key"], bucket_bytes=900).upsert(
                rows({1: 1})
            )
        original_commit(*args, **kwargs)

    monkeypatch.setattr(table.versions, "commit", commit_after_concurrent_write)
    updates = dict.fromkeys(range(2, 30), 2)
    table.upsert(rows(updates))
    assert len(table.versions.current()["buckets"]) >= 32
    assert (
        dict(collect_sorted_tuples(table.read())) == INITIAL_VALUES | {1: 1} | updates
    )
    assert dict(collect_sorted_tuples(table.find(rows(updates)))) == updates


def test_upsert_rebuckets_table_after_unkeyed_rewrite(spark, table, rows):
    Table(spark, table.path).delete_where("key > 1")
    table.upsert(rows({1: 1, 2: 2}))
    assert collect_sorted_tuples(table.read()) == [(0, 0), (1, 1), (2, 2)]


class TestReconciling:
    @pytest.fixture
    def reconcile(self, spark, tmp_path):
        items = [
            make_item_row(put_id, ref, 0)
            for put_id, ref in enumerate(["stays", "offline", "too early", "Case"])
        ]
        publish_items(
            make_input_df(spark, "prediction_items", items),
            f"{tmp_path}/store",
            f"{tmp_path}/rejects",
        )
        snapshots = [
            snapshot("stays", 1),
            snapshot("offline", 1, f_status_online=False),
            snapshot("too early", 0),
        ]
        snapshots += [
            snapshot("case", 1, price=money(1)),
            snapshot("case", 3, f_status_online=None),
            snapshot("", 3),
        ]
        snapshots += [
            snapshot("case", 2, price=money(2), vehicle_version='GT, "long"\n')
        ] * 2
        listings_df = make_input_df(spark, "listing_snapshots", snapshots)
        return lambda first=1: reconcile_store(
            listings_df, days(first, 3), f"{tmp_path}/store", f"{tmp_path}/export"
        )

    @pytest.fixture
    def state(self, spark, tmp_path):
        def read_state():
            exported_rows = []
            for path in (tmp_path / "export").glob("*.csv"):
                with path.open(newline="", encoding="utf-8") as file:
                    header, *records = csv.reader(file)
                assert header == SCORING_FIELDS.names
                exported_rows += [(record[0], record[3]) for record in records]
            return collect_sorted_tuples(
                get_prediction_store(spark, f"{tmp_path}/store").read(), "reference"
            ), sorted(exported_rows)

        return read_state

    def test_deletes_stale_items_and_exports_unscored_listings_once(
        self, reconcile, state
    ):
        active_rows = [
            ("", "to_score", None, None),
            ("case", "to_score", None, 2),
            ("stays", "kept", 0, None),
        ]
        removed_rows = [
            ("Case", "removed", 3, None),
            ("offline", "removed", 1, None),
            ("too early", "removed", 2, None),
        ]
        for expected in (sorted(active_rows + removed_rows), active_rows):
            assert (
                collect_sorted_tuples(
                    reconcile(), "reference", "action", "item.put_id", "listing.price"
                )
                == expected
            )
            assert state() == ([("stays",)], [("", ""), ("case", 'GT, "long"\n')])

    def test_failed_write_leaves_store_and_export_unchanged(self, reconcile, state):
        reconcile(first=0)
        state_before = state()
        for target_class, method_name in ((Folder, "move_to"), (VersionLog, "commit")):
            with stopping(target_class, method_name), pytest.raises(Stop):
                reconcile()
            assert state() == state_before
