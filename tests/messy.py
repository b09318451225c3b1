"""Synthetic marketplace data with frequent quality issues: nulls, duplicates, ties, late loads and malformed text."""

from __future__ import annotations

from random import Random

from tests.rows import (
    PRODUCTS,
    WORD_TAGS,
    make_contract_row,
    make_counter_row,
    day,
    make_item_row,
    load_date_partition,
    money,
    snapshot,
)

NAN = float("nan")

# Day offsets near the boundaries of the training period, the first outcome refresh and the scoring period.
BUSY_DAYS = [
    -73,
    -72,
    -71,
    -70,
    0,
    1,
    2,
    20,
    50,
    79,
    80,
    81,
    82,
    125,
    126,
    127,
    128,
    150,
    202,
    203,
    204,
    205,
]

PAINT_WORDS = (
    "blue Blue GRIS gris grisé bleu bleuté rose_2 dark shiny and et clair mat acier stahl dunkel or été"
).split()
SEPARATORS = [" ", " ", " ", " ", "  ", "\t", "\u00a0", "\n", "-"]
OPTION_LISTS = [
    '["gps", "ABS"]',
    "['abs', ' Toit ', '']",
    '["si\\u00e8ges",\n "gps", "GPS", null, 7]',
    "[]",
    "[ ]",
    "[gps]",
    '["gps]',
    ' ["gps"]',
    '["gps"] ["abs"]',
    "",
    None,
]
CSV_HEADER = (
    "reference,date_snapshot,zip_code,vehicle_version,vehicle_make,vehicle_model,vehicle_energy,customer_type,"
    "price,good_deal_rate,vehicle_mileage,vehicle_year,vehicle_power_din,pictures_data_count_valid"
)
VALID_CSV_LINE = 'N1,2024-05-17,01250,"1.4 ""GT"", long",Velmora,T9,DIESEL,PRO,9500.5,-0.04,52720,2013,190,8'
CSV_LINE_EDITS = [
    ("", ""),
    ("N1", ""),
    ("N1", '""'),
    ("N1", '"N,2"'),
    ("05-17", "02-30"),
    ("05-17", "5-17"),
    ("9500.5", "9500.555"),
    ("9500.5", ""),
    ("52720", "99999999999"),
    ("2013", " 2013"),
    ("-0.04", "1e3"),
    ("T9", 'T"9'),
    ('long"', "long"),
    (",8", ""),
    (",8", ",8,"),
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the input tables. Only their keys and load dates are guaranteed to be valid."""
    rng = Random(seed)

    def pick(*choices: object) -> object:
        return rng.choice(choices)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 4), len(rows) + len(rows) // 4
        )

    def make_paint_phrase() -> str | None:
        tokens = [
            token
            for _ in range(rng.randint(1, 6))
            for token in (pick(*SEPARATORS), pick(*PAINT_WORDS))
        ]
        return pick("".join(tokens[1:]), "".join(tokens[1:]), "".join(tokens), "", None)

    def make_vehicle_version() -> tuple:
        return (
            pick("Délorin", "DÉLORIN", "Kavrix", None),
            pick("T9", "T9", ""),
            pick("I", "I", None),
            pick("a", "b"),
        )

    def make_listing(reference: str, on: int) -> dict:
        version_fields = dict(
            zip(
                (
                    "vehicle_make",
                    "vehicle_model",
                    "vehicle_commercial_name",
                    "vehicle_version",
                ),
                make_vehicle_version(),
            )
        )
        return snapshot(
            reference,
            on,
            pick(on - 1, on - 1, on - 2, on, None),
            date_snapshot=day(pick(on, on, on, on - 1, on - 9, on + 3, None)),
            f_status_online=pick(True, True, True, True, False, None),
            vehicle_id=pick(rng.randrange(60), rng.randrange(2000), None),
            owner_correlation_id=pick(
                "c1",
                "C1",
                f"c{rng.randrange(12)}",
                f"p{rng.randrange(90)}",
                " c2",
                None,
            ),
            price=money(pick(9000, 9000, 12500.5, 0, None)),
            customer_type=pick("PRO", "PRIVATE", None),
            zip_code=pick("2A004", "01000", "7", "", None),
            vehicle_category=pick("SUV", None),
            vehicle_trim_level=pick("Base", "BASE", "Luxe", "", None),
            vehicle_motorization=pick(
                "1.6 DTX 110", " 2.0\tTSX\u00a0150 ", "ELECTRIC 90", "", None
            ),
            vehicle_external_color=make_paint_phrase(),
            vehicle_year=pick(2020, 2026, None),
            vehicle_first_circulation_date=day(pick(-900, -400, 30, None)),
            constructor_warranty_end_date=day(pick(on, on - 1, 400, None)),
            good_deal_rate=pick(0.1, NAN, None),
            **version_fields,
        )

    def make_event_counter() -> dict:
        event_day = pick(*BUSY_DAYS) + pick(-1, 0, 0, 3, 7, 14, 45, 46)
        return make_counter_row(
            pick(
                "L0",
                f"L{rng.randrange(8)}",
                f"L{rng.randrange(130)}",
                f"L{rng.randrange(130)}",
                "l1",
                None,
            ),
            pick(*[event_day] * 9, None),
            pick(0, 1, 2, 5, 9, None),
            loaded=event_day + pick(0, 0, 0, 1, 40, -5),
            event_type=pick(
                "PHONE_CLICKED",
                "EDIT_MAIL_CLICKED",
                *["CLASSIFIED_DISPLAYED"] * 3,
                "phone_clicked",
                None,
            ),
            event_page=pick("LISTING", "LISTING", "DETAIL", "DETAIL", None),
            event_source=pick(
                *["site:web"] * 5, "app:ios", "PARTNER:WEB", "partner:web", None
            ),
            completion_quality=pick("0", "0", "0", "-1", None, None, "1", ""),
        )

    def make_contract_line() -> dict:
        start = pick(*BUSY_DAYS) + pick(-30, 0, 1, 4)
        return make_contract_row(
            pick("C1", "c3", f"C{rng.randrange(12)}", f"C{rng.randrange(12)}"),
            pick(*range(1, 10), None),
            pick(*[start] * 9, None),
            pick(start, start + 1, start + 30, start + 200, start - 1, None),
            pick(100, 0.01, -0.05, 33.33, 0, None),
            ccl_type_de_bien=pick("AUTO", "AUTO", "MOTO", None),
            commande_site_label=pick(*["main"] * 8, "Main", None),
            commande_motif_de_fermeture=pick(None, None, None, "", "erreur", "Erreur"),
            commande_volume_forfait=pick(0, 0, -1, 2, None, None),
            commande_quantity=pick(1, 3, None),
        )

    def make_catalogue_entry(version_id: int, load_day: int) -> dict:
        version_fields = dict(
            zip(
                ("r_make", "r_model", "r_commercial_model", "v_label"),
                make_vehicle_version(),
            )
        )
        validity = {
            "v_start_date": day(pick(-2000, -400, None)),
            "v_end_date": day(pick(-900, -400, None)),
        }
        price = pick(20000.0, 25000.5, 31000.0, 0.0, NAN, None)
        return (
            {"v_version_id": version_id, "v_specs_price": price}
            | version_fields
            | validity
            | load_date_partition(load_day)
        )

    def make_prediction(put_id: int) -> dict:
        value = pick("1", "-0.25", "3.5", "1.", "2,5", "1\n", "", None)
        return make_item_row(
            put_id,
            pick(f"L{put_id % 50}", "l1", "", None),
            pick(126, 127, 128),
            value,
            pick("m", "", None),
        )

    csv_lines = [VALID_CSV_LINE.replace(old, new) for old, new in CSV_LINE_EDITS]
    return {
        "listing_snapshots": add_duplicates(
            [
                make_listing(f"L{i}", on)
                for i in range(120)
                for on in rng.sample(BUSY_DAYS, 6)
            ]
        ),
        "event_counters": add_duplicates([make_event_counter() for _ in range(9000)]),
        "vehicles": add_duplicates(
            [
                {
                    "vehicle_id": rng.randrange(50),
                    "nb_options": pick(0, 2, None),
                    "options": pick(*OPTION_LISTS),
                }
                | {"total_options_price": money(pick(10.01, None))}
                for _ in range(80)
            ]
        ),
        "catalogue": add_duplicates(
            [
                make_catalogue_entry(version_id, load_day)
                for version_id in range(40)
                for load_day in (-200, 1, 90)
            ]
        ),
        "contracts": add_duplicates([make_contract_line() for _ in range(150)]),
        "products": PRODUCTS,
        "scoring_lines": [
            {
                "line_id": line_id,
                "file_name": "new.csv",
                "line_no": line_id + 1,
                "line_text": text,
            }
            for line_id, text in enumerate(
                ["a header", *csv_lines, VALID_CSV_LINE, "", None]
            )
        ],
        "prediction_items": add_duplicates(
            [make_prediction(put_id) for put_id in range(600)]
        ),
        "paint_phrases": [
            {
                "phrase_id": phrase_id,
                "phrase": make_paint_phrase(),
                "lang": pick("fr", "en", "de", None),
                "held_out": False,
            }
            for phrase_id in range(400)
        ],
        "word_tags": WORD_TAGS,
    }
