"""Tests for the reports and audits, using hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from forecourt.operators.catalogue import build_entry_history
from forecourt.plans.validation import validate_sources
from forecourt.reports import audits, dealers, lead_rates, lead_timing, market
from tests.rows import (
    CATALOGUE_NAMES,
    DELIVERY,
    FULL_STOCK,
    PACK_5,
    PACK_8,
    PRODUCTS,
    UNNAMED_PACK,
    VEHICLE_VERSION,
    make_contract_row,
    make_counter_row,
    day,
    days,
    make_input_df,
    load_date_partition,
    money,
    snapshot,
    collect_sorted_tuples,
)

PERIOD = days(0, 9)
MAIL_CLICK_EVENT = {"event_type": "EDIT_MAIL_CLICKED"}
IMPRESSION_EVENT = {"event_type": "CLASSIFIED_DISPLAYED", "event_page": "LISTING"}
DETAIL_VIEW_EVENT = {"event_type": "CLASSIFIED_DISPLAYED", "event_page": "DETAIL"}


def make_catalogue_row(version_id, load_day, price, valid_from=-1000, valid_to=None):
    validity = {"v_start_date": day(valid_from), "v_end_date": day(valid_to)}
    return (
        CATALOGUE_NAMES
        | {"v_version_id": version_id, "v_specs_price": price}
        | validity
        | load_date_partition(load_day)
    )


class TestLeadTiming:
    def test_leads_by_horizon_uses_latest_report_date_within_each_horizon(
        self, warehouse_with
    ):
        reports = (-1, 9), (7, 3), (8, 4), (15, 1), (15, 1), (45, None), (46, 8)
        warehouse = warehouse_with(
            listing_snapshots=[
                snapshot("L"),
                snapshot("first day"),
                snapshot("undated", date_snapshot=None),
            ],
            event_counters=[
                *(make_counter_row("L", *report) for report in reports),
                *(
                    make_counter_row("first day", 0, 5, loaded=80),
                    make_counter_row("undated", 1, 1),
                ),
            ],
        )
        expected = {
            "L": (3, 4, 2, 0),
            "first day": (5, 5, 5, 5),
            "undated": (0, 0, 0, 0),
        }
        assert collect_sorted_tuples(
            lead_timing.leads_by_horizon(warehouse, PERIOD)
        ) == [
            (reference, *horizon_leads)
            for reference, leads in expected.items()
            for horizon_leads in zip((7, 14, 30, 45), leads)
        ]

    def test_leads_by_series_uses_latest_report_per_series(self, warehouse_with):
        warehouse = warehouse_with(
            listing_snapshots=list(map(snapshot, ("corrected", "missed", "silent"))),
            event_counters=[
                *(
                    make_counter_row("corrected", 3, 9),
                    make_counter_row("corrected", 3, 4, loaded=5),
                ),
                *(
                    make_counter_row("missed", 45, 3),
                    make_counter_row("missed", 46, 7),
                    make_counter_row("missed", 0, 2, **MAIL_CLICK_EVENT),
                ),
                *(
                    make_counter_row("missed", 2, 1, completion_quality=None),
                    make_counter_row("missed", 4, None, **MAIL_CLICK_EVENT),
                ),
                make_counter_row("silent", -1, 6),
            ],
        )
        assert collect_sorted_tuples(
            lead_timing.leads_by_series(warehouse, PERIOD)
        ) == [
            ("corrected", 13, 1, 4, -9),
            ("missed", 3, 3, 6, 3),
            ("silent", 0, 0, 0, 0),
        ]

    def test_first_lead_curve_censors_listings_that_go_offline(self, warehouse_with):
        warehouse = warehouse_with(
            listing_snapshots=[
                *(
                    snapshot(reference, customer_type="PRO")
                    for reference in ("quick", "gone", "slow", "never")
                ),
                *(
                    snapshot("gone", 2),
                    snapshot("gone", 3, f_status_online=False),
                    snapshot("never", 60),
                ),
                *(snapshot("untyped"), snapshot("undated", date_snapshot=None)),
            ],
            event_counters=[
                make_counter_row(*report)
                for report in (("quick", 1, 1), ("slow", 2, 0), ("slow", 4, 2))
            ]
            + [make_counter_row("never", 46, 1)],
        )
        curve = {
            row[:2]: row[2:]
            for row in lead_timing.first_lead_curve(warehouse, PERIOD).collect()
        }
        assert len(curve) == 2 * 46
        assert [curve["PRO", day_offset] for day_offset in (0, 1, 2, 3, 4, 45)] == [
            *((4, 0, 1.0), (4, 1, 0.75), (3, 0, 0.75)),
            *((2, 0, 0.75), (2, 1, 0.375), (1, 0, 0.375)),
        ]
        assert (curve[None, 0], curve[None, 1]) == ((1, 0, 1.0), (0, 0, 1.0))

    def test_price_change_response_sums_increments_for_week_before_and_after(
        self, warehouse_with
    ):
        prices = (0, 100), (0, 100), (3, None), (10, 90), (11, 90), (40, 95)
        totals = (2, 1), (3, 3), (9, 4), (10, 9), (16, 7), (17, 50)
        warehouse = warehouse_with(
            listing_snapshots=[
                *(
                    snapshot("L", day_offset, price=money(price))
                    for day_offset, price in prices
                ),
                snapshot("L", 20, price=money(1), f_status_online=False),
            ],
            event_counters=[
                *(make_counter_row("L", *report) for report in totals),
                make_counter_row("L", 9, 500, **IMPRESSION_EVENT),
            ],
        )
        assert collect_sorted_tuples(lead_timing.price_change_response(warehouse)) == [
            ("L", day(10), 100, 90, 2 + 1, 5 - 2),
            ("L", day(40), 90, 95, 0, 0),
        ]


class TestLeadRates:
    def test_funnel_distinguishes_null_models_from_subtotals(self, warehouse_with):
        make_models = {
            "a": ("Kavrix", "T9"),
            "b": ("KAVRIX", "t9"),
            "c": ("kavrix", None),
            "d": (None, None),
        }
        warehouse = warehouse_with(
            listing_snapshots=[
                snapshot(reference, vehicle_make=make, vehicle_model=model)
                for reference, (make, model) in make_models.items()
            ],
            event_counters=[
                *(
                    make_counter_row("a", 1, 60, **IMPRESSION_EVENT),
                    make_counter_row("a", 1, 8, **DETAIL_VIEW_EVENT),
                    make_counter_row("a", 1, 2),
                ),
                *(
                    make_counter_row("b", 1, 20, **IMPRESSION_EVENT),
                    make_counter_row("c", 1, 20, **IMPRESSION_EVENT),
                ),
            ],
        )
        assert collect_sorted_tuples(
            lead_rates.engagement_funnel(warehouse, PERIOD)
        ) == [
            ("all", None, None, 4, 1, 100, 8, 2, 0.08, 0.25),
            ("make", None, None, 1, 0, 0, 0, 0, None, None),
            ("make", "kavrix", None, 3, 1, 100, 8, 2, 0.08, 0.25),
            ("model", None, None, 1, 0, 0, 0, 0, None, None),
            ("model", "kavrix", None, 1, 0, 20, 0, 0, 0.0, None),
            ("model", "kavrix", "t9", 2, 1, 80, 8, 2, 0.1, 0.25),
        ]

    def test_features_floor_ages_and_distinguish_null_from_empty(self, warehouse_with):
        def make_listing_row(
            reference, zip_code, motorization, color, registration_day, warranty_end_day
        ):
            text_fields = {
                "zip_code": zip_code,
                "vehicle_motorization": motorization,
                "vehicle_external_color": color,
            }
            date_fields = {
                "vehicle_first_circulation_date": day(registration_day),
                "constructor_warranty_end_date": day(warranty_end_day),
            }
            return snapshot(reference, **text_fields, **date_fields)

        warehouse = warehouse_with(
            listing_snapshots=[
                make_listing_row("a", "75001", "1.6 DTX 110", "Dark BLUE", -729, 0),
                make_listing_row("b", "75900", "2.0 dtx 150", "BLEU", -365, -1),
                make_listing_row("c", "", "electric", None, 1, None),
                make_listing_row("d", None, None, None, None, None),
            ],
            event_counters=[make_counter_row("a", 1, 3), make_counter_row("c", 1, 1)],
        )
        assert collect_sorted_tuples(
            lead_rates.lead_rate_by_feature(warehouse, PERIOD)
        ) == [
            *(
                ("age_years", None, 1, 0, 0),
                ("age_years", "-1", 1, 1, 1),
                ("age_years", "1", 2, 1, 1.5),
            ),
            *(("color", None, 2, 1, 0.5), ("color", "bleu", 2, 1, 1.5)),
            *(("motor_type", None, 2, 1, 0.5), ("motor_type", "dtx", 2, 1, 1.5)),
            *(("under_warranty", None, 2, 1, 0.5), ("under_warranty", "no", 1, 0, 0)),
            ("under_warranty", "yes", 1, 1, 3),
            *(
                ("zip_prefix", None, 1, 0, 0),
                ("zip_prefix", "", 1, 1, 1),
                ("zip_prefix", "75", 2, 1, 1.5),
            ),
        ]

    def test_counts_listing_once_per_option(self, warehouse_with, at_any_size):
        vehicle_options = [
            (1, '["GPS", " gps"]'),
            (1, "['gps', 'abs']"),
            (2, '["gps", {"a":1,"a":2}]'),
        ]
        vehicle_options += [(2, "[abs]"), (9, '["unlisted"]')]
        warehouse = warehouse_with(
            listing_snapshots=[
                snapshot(reference, vehicle_id=vehicle_id)
                for reference, vehicle_id in zip("abcd", (1, 1, 2, None))
            ],
            event_counters=[make_counter_row("a", 1, 6), make_counter_row("d", 1, 2)],
            vehicles=[
                {"vehicle_id": vehicle_id, "options": options}
                for vehicle_id, options in vehicle_options
            ],
        )
        assert collect_sorted_tuples(
            lead_rates.lead_rate_by_option(warehouse, PERIOD)
        ) == [("abs", 2, 1, 3, 1.5), ("gps", 3, 1, 2, 1)]

    def test_counts_listing_once_per_tier_and_distinguishes_no_pack_from_unnamed_pack(
        self, warehouse_with
    ):
        owners = {"a": "c1", "b": "C1", "c": "c2", "d": "c3", "e": " c1", "f": None}
        warehouse = warehouse_with(
            listing_snapshots=[
                snapshot(reference, owner_correlation_id=owner)
                for reference, owner in owners.items()
            ],
            event_counters=[
                make_counter_row("a", 1, 1),
                make_counter_row("b", 1, 8),
                make_counter_row("a", 1, 30, **IMPRESSION_EVENT),
                make_counter_row("f", 1, 3),
            ],
            contracts=[
                *(
                    make_contract_row("C1", PACK_5, 0, 9),
                    make_contract_row("C1", PACK_8, 0, 9, ccl_type_de_bien="VAN"),
                ),
                *(
                    make_contract_row("C1", FULL_STOCK, 0, 9),
                    make_contract_row("C2", PACK_5, 0, 9),
                    make_contract_row("C3", UNNAMED_PACK, 0, 9),
                ),
            ],
            products=PRODUCTS,
        )
        assert collect_sorted_tuples(
            lead_rates.lead_rate_by_tier(warehouse, PERIOD)
        ) == [
            (False, None, 1, 2, 1, 0, 1.5, 1.5),
            (True, None, 1, 1, 0, 0, 0, 0),
            (True, "FA", 2, 3, 2, 10, 3, 1),
            (True, "MOTO", 1, 2, 2, 15, 4.5, 4.5),
        ]


class TestAudits:
    def test_event_filter_audit_assigns_first_matching_outcome(self, warehouse_with):
        warehouse = warehouse_with(
            listing_snapshots=[
                snapshot("L"),
                snapshot("L"),
                snapshot("undated", date_snapshot=None),
            ],
            event_counters=[
                make_counter_row("L", 1, 1, loaded=10, event_type="SHARED"),
                make_counter_row(
                    "L", 1, 1, event_type="phone_clicked", completion_quality="1"
                ),
                make_counter_row(
                    "L",
                    1,
                    1,
                    completion_quality="1",
                    event_source=None,
                    **IMPRESSION_EVENT,
                ),
                make_counter_row(None, 1, 1, event_source=None, **DETAIL_VIEW_EVENT),
                make_counter_row(None, 1, 1, event_source="partner:web"),
                *(make_counter_row(reference, 1, 1) for reference in (None, "l")),
                *(
                    make_counter_row("L", day_offset, 1, loaded=0)
                    for day_offset in (None, -1, 46)
                ),
                make_counter_row("undated", 1, 1),
                *(
                    make_counter_row("L", day_offset, None, loaded=9)
                    for day_offset in (0, 45, 45)
                ),
            ],
        )
        assert collect_sorted_tuples(audits.event_filter_audit(warehouse, PERIOD)) == [
            *(
                ("detail", "null_source", 1),
                ("impression", "bad_quality", 1),
                ("lead", "excluded_source", 1),
            ),
            *(
                ("lead", "in_window", 3),
                ("lead", "not_in_cohort", 2),
                ("lead", "outside_window", 4),
            ),
            *(("other", "other_event", 1), ("other", "out_of_range", 1)),
        ]

    def test_fanout_audit_multiplies_duplicates_options_and_tiers(self, warehouse_with):
        warehouse = warehouse_with(
            listing_snapshots=[
                *(
                    snapshot("again", vehicle_id=1, owner_correlation_id="c1"),
                    snapshot("again", 5, 4, vehicle_id=2),
                ),
                *(
                    snapshot("copied"),
                    snapshot("copied"),
                    snapshot("single", vehicle_id=2),
                ),
            ],
            vehicles=[
                {"vehicle_id": vehicle_id, "nb_options": n}
                for vehicle_id, n in ((1, 1), (1, 2), (1, None), (2, 1), (2, 1))
            ],
            contracts=[
                make_contract_row("C1", PACK_5, 0, 9),
                make_contract_row("C1", FULL_STOCK, 0, 9),
            ],
            products=PRODUCTS,
        )
        assert collect_sorted_tuples(audits.fanout_audit(warehouse, PERIOD)) == [
            ("again", 2, 3, 2, 7),
            ("copied", 2, 0, 0, 2),
        ]

    def test_label_truncation_audit_detects_leads_loaded_after_period(
        self, warehouse_with
    ):
        warehouse = warehouse_with(
            listing_snapshots=[
                snapshot("complete"),
                snapshot("grew"),
                snapshot("flipped", 8, 7),
                snapshot("no", 8, 7),
            ],
            event_counters=[
                *(
                    make_counter_row("complete", 9, 2),
                    make_counter_row("grew", 9, 1),
                    make_counter_row("grew", 10, 5),
                ),
                make_counter_row("flipped", 8, 3, loaded=10),
            ],
        )
        assert collect_sorted_tuples(
            audits.label_truncation_audit(warehouse, PERIOD)
        ) == [
            (date(2024, 1, 8), 2, 1, 0, 3, 7),
            (date(2024, 1, 15), 2, 1, 1, 0, 3),
        ]

    def test_row_can_fail_multiple_source_checks(self, warehouse_with, tmp_path):
        warehouse = warehouse_with(
            listing_snapshots=[
                *[snapshot("a", vehicle_id=1)] * 4,
                *(
                    snapshot("b", date_snapshot=None),
                    snapshot("c", vehicle_id=2, date_snapshot=day(-1)),
                ),
            ],
            event_counters=[
                make_counter_row("a", 1, 1, loaded=2),
                make_counter_row("A", None, 1),
                make_counter_row(None, 3, 1, loaded=2),
            ],
            vehicles=[
                {"vehicle_id": vehicle_id, "nb_options": n}
                for vehicle_id, n in (*[(1, None), (2, 1)] * 2, (2, 0))
            ],
            contracts=[
                *(
                    make_contract_row("C", PACK_5, 3, 3),
                    make_contract_row("C", PACK_5, 3, 2),
                    make_contract_row("C", PACK_5, None, 2),
                ),
                *(
                    make_contract_row("C", 404, 1, None),
                    make_contract_row("C", None, 1, 2),
                ),
            ],
            products=PRODUCTS,
            catalogue=[
                make_catalogue_row(version_id, 0, price)
                for version_id, price in enumerate(
                    (0.01, 0.0, -1.0, float("nan"), None)
                )
            ],
        )
        assert collect_sorted_tuples(validate_sources(warehouse, str(tmp_path))) == [
            *(
                ("catalogue_no_price", 5, 4),
                ("contract_bad_period", 5, 3),
                ("contract_unknown_product", 5, 2),
            ),
            *(
                ("counter_late", 3, 1),
                ("counter_orphan", 3, 2),
                ("snapshot_date_mismatch", 6, 2),
            ),
            *(
                ("snapshot_repeat", 6, 3),
                ("snapshot_unknown_vehicle", 6, 1),
                ("vehicle_conflict", 5, 3),
            ),
        ]


class TestDealers:
    def test_subscription_matches_only_exact_listing_date(self, warehouse_with):
        warehouse = warehouse_with(
            listing_snapshots=[
                *(
                    snapshot(
                        f"day {day_offset}",
                        day_offset,
                        day_offset - 1,
                        owner_correlation_id="c1",
                    )
                    for day_offset in (0, 3, 6)
                ),
                *(
                    snapshot("private"),
                    snapshot("undated", owner_correlation_id="c1", date_snapshot=None),
                ),
            ],
            contracts=[
                make_contract_row("C1", PACK_5, 0, 5, 100, commande_volume_forfait=5),
                make_contract_row("C1", DELIVERY, 3, 3, 7),
            ],
            products=PRODUCTS,
        )
        assert collect_sorted_tuples(
            dealers.subscription_on_listing_day(warehouse, PERIOD).drop(
                "first_online_date"
            )
        ) == [
            ("day 0", 5, 1, 100, 100, False),
            ("day 3", 5, 1, 107, 100, True),
            ("day 6", None, None, None, None, True),
            ("private", None, None, None, None, False),
            ("undated", None, None, None, None, True),
        ]

    def test_slot_usage_counts_distinct_listings_per_contract_day(self, warehouse_with):
        online_listing_days = (
            ("a", 20),
            ("a", 20),
            ("b", 20),
            ("c", 20),
            ("a", 21),
            ("a", 23),
        )
        warehouse = warehouse_with(
            listing_snapshots=[
                *(
                    snapshot(reference, day_offset, owner_correlation_id="c1")
                    for reference, day_offset in online_listing_days
                ),
                snapshot("b", 21, owner_correlation_id="c1", f_status_online=False),
                snapshot("d", 22, owner_correlation_id="c2"),
            ],
            contracts=[
                make_contract_row("C1", PACK_5, 0, 22, commande_volume_forfait=2),
                make_contract_row("C2", DELIVERY, 22, 22),
            ],
            products=PRODUCTS,
        )
        assert collect_sorted_tuples(dealers.slot_usage(warehouse, days(0, 30))) == [
            ("C1", date(2024, 1, 1), 2, 4, 4, 3, 1, 1.0),
            ("C1", date(2024, 2, 1), 1, 2, 0, 0, 0, 0.0),
            ("C2", date(2024, 2, 1), 1, 0, 1, 1, 1, None),
        ]


class TestMarket:
    def test_snapshot_calendar_shows_gaps_and_lagging_dates(self, warehouse_with):
        warehouse = warehouse_with(
            listing_snapshots=[
                *(
                    snapshot("a"),
                    snapshot("a"),
                    snapshot("b"),
                    snapshot("c", date_snapshot=day(-3)),
                ),
                *(
                    snapshot("a", 1, f_status_online=False),
                    snapshot("b", 1, date_snapshot=None),
                ),
                *(snapshot("a", 2), snapshot("b", 3, date_snapshot=day(2))),
            ]
        )
        assert collect_sorted_tuples(
            market.snapshot_calendar(warehouse, days(0, 2))
        ) == [
            (day(-3), 1, False),
            (day(0), 2, False),
            (day(1), 0, True),
            (day(2), 1, False),
        ]

    def test_retained_value_uses_latest_valid_catalogue_entry_as_of_listing_date(
        self, warehouse_with, at_any_size
    ):
        catalogue = [
            *(make_catalogue_row(1, load_day, 100.0) for load_day in (1, 3, 5)),
            *(
                make_catalogue_row(2, load_day, 200.0, valid_to=-500)
                for load_day in (1, 5)
            ),
            *(
                make_catalogue_row(3, load_day, price, -100, -100)
                for load_day, price in ((7, 0.0), (8, 50.0), (9, float("nan")))
            ),
            make_catalogue_row(4, 1, 400.0, valid_from=None),
        ]
        cases = {
            "before any load": (0, -500, None, None, None),
            "higher id": (2, -500, 2, 200.0, 0.125),
            "higher id left out": (4, -500, 1, 100.0, 0.25),
            "higher id back": (5, -500, 2, 200.0, 0.125),
            "both dropped": (9, -1000, 2, 200.0, 0.125),
            "expired": (5, -499, 1, 100.0, 0.25),
            "free": (7, -100, 3, 0.0, None),
            "repriced": (8, -100, 3, 50.0, 0.5),
            "unpriced": (9, -100, 3, None, None),
            "too old": (9, -1001, None, None, None),
            "unregistered": (9, None, None, None, None),
        }
        listings = [
            snapshot(
                name,
                listing_day,
                listing_day - 1,
                price=money(25),
                vehicle_first_circulation_date=day(registration_day),
                **VEHICLE_VERSION,
            )
            for name, (listing_day, registration_day, *_) in cases.items()
        ]
        priced_df = market.retained_value(
            warehouse_with(listing_snapshots=listings, catalogue=catalogue), PERIOD
        )
        assert {row[0]: row[2:] for row in priced_df.collect()} == {
            name: case[2:] for name, case in cases.items()
        }

    @pytest.mark.parametrize("loads", [3, 200])
    def test_unchanged_catalogue_loads_add_no_history_rows(self, spark, loads):
        catalogue = [
            make_catalogue_row(
                version_id, load_day, 100.0 if load_day or version_id else 90.0
            )
            for load_day in range(loads)
            for version_id in (0, 1)
        ]
        history_df = build_entry_history(make_input_df(spark, "catalogue", catalogue))
        assert collect_sorted_tuples(
            history_df, "v_version_id", "v_specs_price", "known_from", "known_until"
        ) == [
            (0, 90.0, day(0), day(0)),
            (0, 100.0, day(1), None),
            (1, 100.0, day(0), None),
        ]
