"""Tests for column expressions, using hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from forecourt import Period
from forecourt.functions import colours, dates, options, packing, parsing, prices, text
from forecourt.operators.dealers import tier_of
from forecourt.operators.row_features import lowercase_text
from forecourt.sources.schemas import DATE, DOUBLE, FLAG, INT, MONEY


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input key in ``cases`` to its expected value."""

    def assert_expression(expression, cases, input_types=("string",)):
        rows = [inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases]
        input_df = spark.createDataFrame(
            rows,
            ", ".join(
                f"c{index} {data_type}" for index, data_type in enumerate(input_types)
            ),
        )
        results = input_df.select(expression(*map(col, input_df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_expression


@pytest.mark.parametrize("kind, spell", [("string", "{:02d}".format), ("int", int)])
def test_string_and_int_partition_columns_compare_as_dates(spark, kind, spell):
    expected = {
        (2023, 11, 29): False,
        (2023, 11, 30): True,
        (2023, 12, 1): True,
        (2024, 1, 31): True,
        (2024, 2, 5): True,
        (2024, 2, 6): False,
        (2024, 12, 1): False,
        (2023, 1, 31): False,
    }
    partition_values = [tuple(map(spell, parts)) for parts in expected]
    df = spark.createDataFrame(
        partition_values, f"year {kind}, month {kind}, day {kind}"
    )
    result_df = df.select(
        dates.partition_date(),
        dates.loaded_during(Period.of("2023-11-30", "2024-02-05")),
    )
    assert dict(result_df.collect()) == {
        date(*parts): in_period for parts, in_period in expected.items()
    }


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period.of("2024-01-02", "2024-01-01")


def test_day_differences(check):
    today = date(2024, 3, 1)
    check(
        dates.warranty_days,
        {(date(2024, 2, 28), today): -2, (None, today): None},
        ("date", "date"),
    )
    age_cases = {
        (today, date(2023, 3, 1), 2020): 366,
        (today, None, 2020): 1460,
        (today, None, 2025): -365,
        (today, None, 9_999_999): None,
        (today, None, None): None,
        (None, date(2023, 3, 1), 2020): None,
    }
    check(dates.vehicle_age_days, age_cases, ("date", "date", "int"))


def test_price_ratio_defaults_to_one_for_null_or_nan(check):
    cases = {
        (10.0, 20.0): 10 / 20.000001,
        (0.0, 0.0): 0.0,
        (None, 5.0): 1.0,
        (5.0, float("nan")): 1.0,
    }
    check(prices.price_ratio, cases, ("double", "double"))


def test_zip_prefix(check):
    check(text.zip_prefix, {"01000": "01", "2A004": "2A", "7": "7", "": "", None: None})


def test_motor_type_requires_exactly_three_tokens(check):
    cases = {
        "1.6 HDI 110": "HDI",
        " 2.0\u00a0TSX\t\t150\n": "TSX",
        "1.6 HDI": None,
        "1.6 HDI 110 FAP": None,
        "": None,
    }
    check(text.motor_type, cases | {None: None})


def test_strip_space_trims_unicode_whitespace(check):
    long_gap = "a" + " " * 200_000 + "b"
    check(
        text.strip_space,
        {"\t\u00a0a  b \u00a0\n": "a  b", " \n": "", long_gap + " ": long_gap},
    )


def test_find_colour_returns_first_whole_word_match(check):
    cases = {
        "toit Black et rouge": "Black",
        "light/GREY": "GREY",
        "🚗bleu": "bleu",
        "grisé": None,
        "noir_8 2red": None,
        "𝐀bleu": None,
        "bleuté vert": "vert",
    }
    check(colours.find_colour, cases)


def test_base_colour_maps_every_colour_to_french(check):
    english = (
        "blue red green yellow orange purple pink gray grey black white brown".split()
    )
    french = (
        "bleu rouge vert jaune orange violet rose gris gris noir blanc marron".split()
    )
    translations = dict(zip(english + french, french + french))
    check(
        colours.base_colour,
        translations
        | {
            f"mat {word.upper()}": french_name
            for word, french_name in translations.items()
        },
    )


def test_case_conversion_is_unaffected_by_turkish_locale(spark, check):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        check(text.dealer_key, {"délorin": "DÉLORIN"})
        check(options.option_names, {'["DÉLORIN"]': ["délorin"]})
        assert (
            lowercase_text(
                spark.createDataFrame([("DÉLORIN",)], "vehicle_make string")
            ).first()[0]
            == "délorin"
        )
    finally:
        locale_class.setDefault(original_locale)


def test_base_colour(check):
    cases = {
        "blue": "bleu",
        "Blue": "Blue",
        "bleu\tnuit": "bleu\tnuit",
        "DARK BLUE": "bleu",
        "sable clair": "sable",
    }
    check(colours.base_colour, cases | {" sable": "", "": "", None: None})


def test_colour_remainder_removes_all_case_sensitive_matches(check):
    cases = {
        "bleu bleuté": "té",
        "Bleu bleuté": "bleuté",
        "sable clair": "clair",
        " mat": "mat",
    }
    check(colours.colour_remainder, cases)


def test_normalise_options(check):
    check(
        options.normalise_options,
        {"['gps']": "['gps']"} | dict.fromkeys(["[x", " [1]", "[1]\n", "", None], "[]"),
    )


def test_has_options_requires_single_valid_non_empty_array(check):
    non_empty_arrays = [
        "['gps']",
        "[\"a\", 'b']",
        "[\n1\n]",
        "[null]",
        '[""]',
        "[[]]",
        '["a [b]"]',
    ]
    empty_or_invalid = [
        "[]",
        "[ ]",
        "[gps, abs]",
        '["gps]',
        '["a",]',
        '["a"]]',
        '["a"],["b"]',
        '["a"] ["b"]',
        "[NaN]",
        "{}",
    ]
    check(
        options.has_options,
        dict.fromkeys(non_empty_arrays, 1)
        | dict.fromkeys([*empty_or_invalid, None], 0),
    )


def test_option_names_returns_distinct_string_elements(check):
    cases = {
        '["GPS", " gps ", "si\\u00e8ges", "", null, 7, ["nested"]]': ["gps", "sièges"],
        "['écran 10\"', 'd\\'angle']": ['écran 10"', "d'angle"],
        '["gps", {"a":1,"a":2}, "7", 1e999, true, "[x]"]': ["gps", "7", "[x]"],
        '["gps"] ["abs"]': None,
        '["' + '\\"' * 100_000 + "]": None,
    }
    check(options.option_names, cases)


def test_tier_of(check):
    cases = {
        "FULL STOCK": "MOTO",
        "Forfait 7 annonces Internet": "FAI",
        "Forfait 20 annonces Internet": "FAI",
        "Forfait 50 annonces Internet": "FAI",
        "Forfait supérieur à 50 annonces Internet": "FAI",
        "Forfait 2 annonces": "FA",
        "Pack 2 annonces": "FA",
        "Pack 5 annonces": "FA",
        "Pack 8 annonces": "FA",
        "Tarif Petits Prix": "PETITS PRIX",
    }
    check(
        tier_of,
        cases | {label: label for label in ("Pack MOTO", "pack 5 annonces", "", None)},
    )


def test_csv_fields_are_unquoted_but_not_trimmed(check):
    cases = {
        ' a ,"b,""c""",,"",""""': [" a ", 'b,"c"', None, None, '"'],
        "a,, b,": ["a", None, " b", None],
        "": [None],
    }
    long_lines = {
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        '"x",' * 50_000: ["x"] * 50_000 + [None],
    }
    check(parsing.csv_fields, cases | long_lines)


def test_csv_fields_returns_null_for_malformed_quoting(check):
    check(
        parsing.csv_fields, dict.fromkeys(['"a,b', 'a"b,c', '"a"b,c', ' "a",b', None])
    )


def test_pack_report_round_trips_and_preserves_sort_order(spark):
    boundary_dates = [
        date(1, 1, 1),
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2024, 3, 1),
        date(9999, 12, 31),
    ]
    reports = list(
        product(boundary_dates, boundary_dates, [-(2**63), -1, 0, 7, 2**63 - 1])
    )
    df = spark.createDataFrame(reports[::-1], "event date, load date, total long")
    packed = packing.pack_report(*map(col, df.columns))
    unpacked_df = df.orderBy(packed).select(
        *packing.unpack_dates(packed), packing.unpack_total(packed)
    )
    assert list(map(tuple, unpacked_df.collect())) == reports


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            INT,
            {"-007": -7, "2147483647": 2147483647},
            ["2147483648", "+1", " 1", "1\n", "1.0", "١"],
        ),
        (
            MONEY,
            {"12.5": Decimal("12.50"), "9" * 16: Decimal("9" * 16)},
            ["1.005", "1.", ".5", "1" + "0" * 16],
        ),
        (DOUBLE, {"-0.125": -0.125, "3": 3.0}, ["1e3", "NaN", "9" * 400]),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-1", "0000-01-01", "2024-01-01 "],
        ),
    ],
)
def test_parse_strictly(check, kind, readable, unreadable):
    check(
        lambda value: parsing.parse_strictly(value, kind),
        readable | dict.fromkeys(unreadable),
    )


def test_parse_strictly_rejects_unsupported_types(spark):
    with pytest.raises(TypeError, match="boolean"):
        parsing.parse_strictly(lit("true"), FLAG)
