"""Tests for the calendar, dealer tiers, spend and dealer reports, using hand-computed expected results."""

from __future__ import annotations

from dataclasses import replace

import pytest

from forecourt import Marketplace
from forecourt.plans.listing_tables import Subscriptions
from forecourt.reports.dealers import cost_per_lead
from tests.rows import (
    COURSE,
    DELIVERY,
    FULL_STOCK,
    PACK_5,
    PACK_8,
    PER_AD,
    PRODUCTS,
    SHOWCASE,
    UNNAMED_PACK,
    make_contract_row,
    day,
    days,
    money,
    snapshot,
    collect_sorted_tuples,
)


@pytest.fixture
def subscriptions(warehouse_with):
    def build_subscriptions(contracts, calendar=(1, 2, 5, 6, 7), market=Marketplace()):
        snapshots = [snapshot("L", day_offset) for day_offset in calendar]
        warehouse = warehouse_with(
            listing_snapshots=snapshots, contracts=contracts, products=PRODUCTS
        )
        return Subscriptions.during(replace(warehouse, market=market), days(0, 9))

    return build_subscriptions


def test_contract_line_is_active_on_calendar_days_within_its_date_range(subscriptions):
    ranges = {
        "across": (2, 5),
        "in gap": (3, 4),
        "open": (1, None),
        "no start": (None, 5),
        "reversed": (5, 2),
    }
    ranges |= {"before": (-9, 0), "after": (8, 99), "overhang": (7, 99)}
    daily_spend_df = subscriptions(
        [make_contract_row(name, PACK_5, *bounds) for name, bounds in ranges.items()]
    ).daily_spend()
    expected = [("across", day(2)), ("across", day(5)), ("overhang", day(7))]
    assert (
        collect_sorted_tuples(daily_spend_df, "ccl_numero", "date_snapshot") == expected
    )


def test_empty_calendar_returns_no_rows(subscriptions):
    empty_subscriptions = subscriptions(
        [make_contract_row("C", PACK_5, 0, 9)], calendar=()
    )
    assert (
        collect_sorted_tuples(empty_subscriptions.first_day_spend())
        == collect_sorted_tuples(empty_subscriptions.tier_history())
        == []
    )


def test_first_day_tiers(subscriptions):
    contracts = [
        *(make_contract_row("merged", product, 0, 9) for product in (PACK_5, PACK_8)),
        *(
            make_contract_row("two", PACK_5, 3, 9),
            make_contract_row("two", FULL_STOCK, 5, 9),
            make_contract_row("two", SHOWCASE, 6, 9),
        ),
        make_contract_row("bikes", FULL_STOCK, 0, 9, ccl_type_de_bien="MOTO"),
        *(
            make_contract_row("showcase", DELIVERY, 0, 9),
            make_contract_row("showcase", SHOWCASE, 2, 9),
        ),
        make_contract_row("unnamed", UNNAMED_PACK, 0, 9),
        make_contract_row(
            "cancelled", PACK_5, 0, 9, commande_motif_de_fermeture="Erreur"
        ),
        make_contract_row("elsewhere", PACK_5, 0, 9, commande_site_label="other"),
    ]
    assert collect_sorted_tuples(
        subscriptions(contracts).first_day_tiers(),
        "ccl_numero",
        "date_snapshot",
        "niveau_pack",
    ) == [
        ("bikes", day(1), "Pack MOTO"),
        ("merged", day(1), "FA"),
        ("showcase", day(2), "OR"),
        ("two", day(5), "FA"),
        ("two", day(5), "MOTO"),
        ("unnamed", day(1), None),
    ]


def test_first_day_spend(subscriptions):
    pack = make_contract_row("pack", PACK_5, 0, 9, 100, commande_volume_forfait=5)
    contracts = [
        make_contract_row(
            "per ad", PER_AD, 0, 9, 30, commande_volume_forfait=0, commande_quantity=3
        ),
        make_contract_row("add-on", DELIVERY, 3, 9, 20),
        *(
            pack,
            pack,
            make_contract_row("pack", DELIVERY, 1, 1, 7),
            make_contract_row("pack", PACK_8, 2, 9, 999),
        ),
        make_contract_row("blank", PER_AD, 0, 9),
        *(
            make_contract_row("unbilled", COURSE, 0, 9, 5),
            make_contract_row("unknown product", 404, 0, 9, 5),
        ),
    ]
    assert collect_sorted_tuples(subscriptions(contracts).first_day_spend()) == [
        ("add-on", day(5), 0, 0, 20, None),
        ("blank", day(1), None, 0, None, None),
        ("pack", day(1), 5, 1, 207, 200),
        ("per ad", day(1), 3, 0, 30, 30),
    ]


def test_site_and_add_on_families_are_configurable(subscriptions):
    contracts = [
        make_contract_row("ours", COURSE, 0, 9, 5, commande_site_label="second"),
        make_contract_row("theirs", PACK_5, 0, 9, 5),
    ]
    spend_df = subscriptions(
        contracts, market=Marketplace("second", add_on_families=("Formation",))
    ).first_day_spend()
    assert collect_sorted_tuples(spend_df, "ccl_numero") == [("ours",)]


def test_tier_history_splits_periods_only_on_inactive_calendar_days(subscriptions):
    contracts = [
        *(
            make_contract_row("over gap", PACK_5, 1, 2),
            make_contract_row("over gap", PACK_8, 5, 6),
        ),
        *(
            make_contract_row("nested", PACK_5, 1, 6),
            make_contract_row("nested", PACK_5, 2, 2),
            make_contract_row("nested", PACK_5, 7, 7),
        ),
        *(
            make_contract_row("lapsed", PACK_5, 0, 2),
            make_contract_row("lapsed", PACK_5, 6, 30),
        ),
    ]
    assert collect_sorted_tuples(subscriptions(contracts).tier_history()) == [
        ("lapsed", "FA", day(1), day(2), 2, False),
        ("lapsed", "FA", day(6), day(7), 2, True),
        ("nested", "FA", day(1), day(7), 5, True),
        ("over gap", "FA", day(1), day(6), 4, False),
    ]


def test_prorated_costs_round_half_away_from_zero(warehouse_with):
    prices = {
        "credit": "-0.05",
        "half": "0.05",
        "huge": "9999999999999999.99",
        "unpriced": None,
    }
    contracts = [
        make_contract_row(name, PACK_5, 9, 10, price) for name, price in prices.items()
    ]
    costs_df = cost_per_lead(
        warehouse_with(contracts=contracts, products=PRODUCTS), days(0, 9)
    )
    assert collect_sorted_tuples(costs_df) == [
        (name, money(cost), 0, 0, None)
        for name, cost in zip(prices, ("-0.03", "0.03", "5000000000000000", "0"))
    ]
