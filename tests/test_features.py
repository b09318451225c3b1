"""Tests for paint name parsing, fitted lookup tables and feature preparation jobs."""

from __future__ import annotations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from forecourt.operators.adjectives import list_adjectives
from forecourt.operators.catalogue import with_list_price
from forecourt.operators.paints import parse_paint_names
from forecourt.operators.row_features import with_day_differences
from forecourt.operators.target_means import fit_target_means, with_target_means
from forecourt.operators.trim_index import fit_trim_index, with_trim_index
from forecourt.plans.features import prepare_scoring_features, prepare_training_features
from tests.rows import (
    CATALOGUE_NAMES,
    VEHICLE_VERSION,
    WORD_TAGS,
    days,
    make_input_df,
    load_date_partition,
    snapshot,
    collect_sorted_tuples,
)


@pytest.fixture
def lexicon(spark):
    return make_input_df(spark, "word_tags", WORD_TAGS)


def test_parse_paint_names(spark, lexicon, at_any_size):
    expected = {
        None: (None, None),
        "": ("", None),
        "blue": ("bleu", None),
        "dark blue": ("bleu", "dark"),
        "bleu ": ("bleu", ""),
        "bleu bleuté": ("bleu", "té"),
        "gris acier métallisé": ("gris", "métallisé"),
        "gris inconnu métallisé": ("gris", "métallisé"),
        "steel roof Dark blue": ("bleu", "Dark"),
        "grey stahl dunkel clair": ("gris", "stahl"),
        "red steel dark acier mat": ("rouge", "mat"),
        "noir  noir": ("noir", ""),
        f"bleu {'acier ' * 20_000}profond": ("bleu", "profond"),
    }
    paints_df = spark.createDataFrame(
        [(name,) for name in expected] * 2, "vehicle_external_color string"
    )
    parsed_rows = parse_paint_names(paints_df, lexicon).collect()
    assert len(parsed_rows) == len(expected)
    assert {
        row.vehicle_external_color: (row.color, row.adjectives) for row in parsed_rows
    } == expected


def test_list_adjectives(spark, lexicon):
    cases = [
        ("Clair\tet mat et nacré", "fr", ["Clair", "Clair et mat", "mat", "nacré"]),
        (
            "dark and shiny or light",
            "en",
            ["dark", "dark and shiny", "shiny", "shiny or light", "light"],
        ),
        ("steel vibrant roof", "en", ["vibrant"]),
        ("acier NACRÉ clair,", "fr", ["acier"]),
        ("stahl dunkel brillant", "de", ["stahl"]),
        (" clair", None, [""]),
        (None, "fr", []),
    ]
    phrases = [
        {"phrase_id": phrase_id, "phrase": phrase, "lang": lang}
        for phrase_id, (phrase, lang, _) in enumerate(cases)
    ]
    assert collect_sorted_tuples(
        list_adjectives(make_input_df(spark, "paint_phrases", phrases), lexicon)
    ) == [
        (phrase_id, hit_no, hit)
        for phrase_id, (_, _, hits) in enumerate(cases)
        for hit_no, hit in enumerate(hits, 1)
    ]


def test_detects_french_adjectives_by_suffix(spark, lexicon):
    adjectives = "doré dorée dorés dorées luisant luisante luisants luisantes soyeux soyeuse soyeuses".split()
    adjectives += "sportif sportive sportifs sportives".split()
    phrases = [
        {
            "phrase_id": 1,
            "phrase": " ".join(["sable", "argent", "dore", "bleus", *adjectives]),
            "lang": "fr",
        }
    ]
    assert [
        word
        for *_, word in collect_sorted_tuples(
            list_adjectives(make_input_df(spark, "paint_phrases", phrases), lexicon)
        )
    ] == adjectives


def test_list_price_uses_latest_load_and_breaks_ties_by_highest_id(spark):
    entries = [(9, 0, 100.0), (1, 30, 200.0), (2, 30, float("nan"))]
    catalogue = [
        CATALOGUE_NAMES
        | {"v_version_id": version_id, "v_specs_price": price}
        | load_date_partition(day_offset)
        for version_id, day_offset, price in entries
    ]
    listings = [
        snapshot("known", **VEHICLE_VERSION),
        snapshot("upper", **VEHICLE_VERSION | {"vehicle_make": "KAVRIX"}),
    ]
    priced_df = with_list_price(
        make_input_df(spark, "listing_snapshots", listings),
        make_input_df(spark, "catalogue", catalogue),
    )
    assert collect_sorted_tuples(
        priced_df, "reference", "v_version_id", "v_specs_price"
    ) == [("known", 2, None), ("upper", None, None)]


def test_trim_index(spark, at_any_size):
    def make_listings_df(*rows):
        return spark.createDataFrame(
            [
                (listing_id, make, "T9", "I", trim, price)
                for listing_id, (make, trim, price) in enumerate(rows)
            ],
            "id int, vehicle_make string, vehicle_model string, vehicle_commercial_name string,"
            " vehicle_trim_level string, v_specs_price double",
        )

    training_rows = [
        ("K", "A", 10.0),
        ("K", "A", 20.0),
        ("K", None, 60.0),
        ("K", "C", float("nan")),
        (None, "A", 900.0),
    ]
    scoring_rows = [
        ("K", "A", None),
        ("K", "", None),
        ("K", "C", None),
        ("K", "unseen", 5.0),
        (None, "A", 900.0),
    ]
    indexed_df = with_trim_index(
        make_listings_df(*scoring_rows),
        fit_trim_index(make_listings_df(*training_rows)),
    )
    assert [
        ratio
        for _, ratio in collect_sorted_tuples(indexed_df, "id", "trim_level_normalized")
    ] == pytest.approx([0.5, 2, 1, 1, 1])


def test_target_mean_encoding(spark, at_any_size):
    schema = "make string, leads int"
    encodings = {"encoded": "make"}
    training_df = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", None), ("", 10), (None, 6)], schema
    )
    scoring_df = spark.createDataFrame(
        [(make, None) for make in (None, "", "a", "unseen")], schema
    )
    encoded_df = with_target_means(
        scoring_df, fit_target_means(training_df, "leads", encodings), encodings
    )
    assert collect_sorted_tuples(encoded_df, "make", "encoded") == [
        (None, None),
        ("", 10.0),
        ("a", 2.0),
        ("unseen", None),
    ]


def test_day_differences_accept_string_dates(spark):
    df = spark.createDataFrame(
        [("2024-03-01 23:59:00", "2024-02-28", "2023-03-01", 2020)],
        "date_snapshot string, constructor_warranty_end_date string, vehicle_first_circulation_date string,"
        " vehicle_year int",
    )
    assert collect_sorted_tuples(
        with_day_differences(df), "diff_warranty", "diff_circulation"
    ) == [(-2, 366)]


def test_writes_wide_table_once_and_cleans_up_intermediate_files(
    warehouse_with, as_if_large, tmp_path, monkeypatch
):
    warehouse = warehouse_with(
        listing_snapshots=[
            snapshot(
                "A",
                vehicle_id=1,
                vehicle_external_color="dark blue",
                zip_code="",
                **VEHICLE_VERSION,
            )
        ],
        vehicles=[
            {"vehicle_id": vehicle_id, "options": "['gps']"} for vehicle_id in range(50)
        ],
    )
    original_write = DataFrameWriter.parquet
    written_tables = {}

    def write_and_capture(writer, path):
        original_write(writer, path)
        written_tables[path] = pq.read_table(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture)
    features_df = prepare_training_features(
        warehouse, days(0, 9), f"{tmp_path}/export", f"{tmp_path}/lookups"
    )
    assert collect_sorted_tuples(
        features_df, "zip_code", "vehicle_energy", "adjectives", "has_options"
    ) == [("", None, "dark", 1)]
    assert [
        table.num_columns for table in written_tables.values() if table.num_columns > 10
    ] == [55]
    assert {
        table.num_rows
        for table in written_tables.values()
        if "options" in table.column_names
    } == {1}
    assert all(
        path.startswith(str(tmp_path))
        for path in written_tables
        if Path(path.removeprefix("file:")).exists()
    )


def test_scoring_raises_without_saved_lookups(warehouse_with, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
        prepare_scoring_features(
            warehouse_with(), days(0, 9), f"{tmp_path}/scoring", f"{tmp_path}/lookups"
        )
