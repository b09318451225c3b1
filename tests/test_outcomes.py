"""Tests for cohort selection, event filtering and 45-day outcomes, using hand-computed expected results."""

from __future__ import annotations

import pytest

from forecourt import Marketplace
from forecourt.operators.cohort import filter_new_listings, preview
from forecourt.operators.events import (
    LEAD,
    compute_daily_increments,
    select_metric_events,
    select_valid_events,
)
from forecourt.operators.outcomes import compute_cohort_totals
from forecourt.plans.listing_tables import listing_outcomes
from forecourt.plans.outcome_table import refresh_outcomes
from forecourt.sources.versions import VersionLog
from tests.failures import Stop, stopping
from tests.rows import (
    make_counter_row,
    day,
    days,
    make_input_df,
    snapshot,
    collect_sorted_tuples,
)

IMPRESSION_EVENT = {"event_type": "CLASSIFIED_DISPLAYED", "event_page": "LISTING"}


def collect_cohort_totals(spark, snapshots, counters):
    cohort_df = filter_new_listings(
        make_input_df(spark, "listing_snapshots", snapshots), None
    )
    return collect_sorted_tuples(
        compute_cohort_totals(
            cohort_df,
            select_valid_events(
                make_input_df(spark, "event_counters", counters), Marketplace()
            ),
        )
    )


def test_cohort_is_filtered_by_load_date(spark):
    snapshots = [
        *(snapshot("daily", day_offset, published=0) for day_offset in (0, 1, 2)),
        snapshot("lagging", date_snapshot=day(-2)),
        snapshot("offline", f_status_online=False),
        snapshot("unknown", f_status_online=None),
        snapshot("unpublished", published=None),
        snapshot("too late", on=6, published=5),
        snapshot("last day", on=5, published=4),
    ]
    cohort_df = filter_new_listings(
        make_input_df(spark, "listing_snapshots", snapshots), days(0, 5)
    )
    expected = [("daily", day(1)), ("lagging", day(-2)), ("last day", day(5))]
    assert collect_sorted_tuples(cohort_df, "reference", "date_snapshot") == expected
    assert len(cohort_df.columns) == 54


def test_preview_sorts_null_dates_last(spark):
    snapshots = [
        snapshot("a", date_snapshot=None),
        snapshot("c"),
        snapshot("c"),
        snapshot("b", on=3, published=2),
    ]
    preview_df = preview(
        filter_new_listings(make_input_df(spark, "listing_snapshots", snapshots), None)
    )
    assert collect_sorted_tuples(preview_df, "row_no", "reference") == [
        (1, "c"),
        (2, "c"),
        (3, "b"),
        (4, "a"),
    ]


def test_event_filter_keeps_null_quality_and_drops_null_source(spark):
    counters = [
        *(
            make_counter_row(f"quality {code}", 0, 1, completion_quality=code)
            for code in (None, "-1", "1", "")
        ),
        *(
            make_counter_row(f"source {name}", 0, 1, event_source=name)
            for name in (None, "partner:web", "PARTNER:WEB")
        ),
    ]
    counters_df = make_input_df(spark, "event_counters", counters)
    expected = [("quality -1",), ("quality None",), ("source PARTNER:WEB",)]
    assert (
        collect_sorted_tuples(
            select_metric_events(counters_df, LEAD, days(0, 0), Marketplace()),
            "classified_ref",
        )
        == expected
    )
    with_partners_df = select_metric_events(
        counters_df, LEAD, days(0, 0), Marketplace(excluded_sources=())
    )
    assert collect_sorted_tuples(with_partners_df, "classified_ref") == [
        *expected,
        ("source partner:web",),
    ]


def test_totals_use_only_latest_event_date_in_window(spark):
    mail_event = {"event_type": "EDIT_MAIL_CLICKED"}
    counters = [
        *(
            make_counter_row("edges", day_offset, total)
            for day_offset, total in ((-1, 9), (0, 7), (45, 4), (46, 8))
        ),
        *(
            make_counter_row("same day", 10, 3),
            make_counter_row("same day", 10, 2, **mail_event),
        ),
        *(
            make_counter_row("earlier mail", 10, 3),
            make_counter_row("earlier mail", 9, 2, **mail_event),
        ),
        *(make_counter_row("null last", 1, 3), make_counter_row("null last", 2, None)),
        *(
            make_counter_row("own days", 1, 3),
            make_counter_row("own days", 30, 500, **IMPRESSION_EVENT),
        ),
        make_counter_row("outside", 46, 1),
    ]
    snapshots = [
        snapshot(reference) for reference in {row["classified_ref"] for row in counters}
    ]
    assert collect_cohort_totals(spark, snapshots, counters) == [
        ("earlier mail", 3, None, None),
        ("edges", 4, None, None),
        ("null last", None, None, None),
        ("own days", 3, 500, None),
        ("same day", 5, None, None),
    ]


def test_events_are_counted_once_per_matching_cohort_row(spark):
    snapshots = [
        snapshot("L"),
        snapshot("L"),
        snapshot("L", on=20, published=19),
        snapshot("L", on=40, published=39),
    ]
    assert collect_cohort_totals(spark, snapshots, [make_counter_row("L", 30, 2)]) == [
        ("L", 6, None, None)
    ]


def test_listing_outcomes_deduplicates_listings_and_uses_full_window(
    warehouse_with, at_any_size
):
    warehouse = warehouse_with(
        listing_snapshots=[
            snapshot("L"),
            snapshot("L"),
            snapshot("L", 3, 2),
            snapshot("undated", date_snapshot=None),
        ],
        event_counters=[
            make_counter_row("L", 45, 2, loaded=85),
            make_counter_row("L", 47, 9),
            make_counter_row("undated", 1, 1),
        ],
    )
    assert collect_sorted_tuples(listing_outcomes(warehouse, days(0, 5))) == [
        ("L", day(0), 2, 0, 0),
        ("undated", None, 0, 0, 0),
    ]


def test_daily_increments_handle_corrections_and_counter_resets(spark):
    counters = [
        *[make_counter_row("L", 1, 5)] * 2,
        make_counter_row("L", 4, 9),
        make_counter_row("L", 4, 7, loaded=6),
        make_counter_row("L", 9, 2),
    ]
    increments_df = compute_daily_increments(
        make_input_df(spark, "event_counters", counters)
    )
    assert collect_sorted_tuples(
        increments_df, "event_date", "running_total", "increment"
    ) == [
        (day(1), 5, 5),
        (day(4), 7, 2),
        (day(9), 2, -5),
    ]


class TestRefresh:
    PERIOD = days(0, 30)
    FINAL = [
        ("added to", 5),
        ("early counter", 4),
        ("lowered", 1),
        ("same count", 2),
        ("stale", 6),
    ]

    @pytest.fixture
    def warehouse(self, warehouse_with):
        return warehouse_with(
            listing_snapshots=[
                *map(snapshot, ("added to", "lowered", "same count", "stale")),
                snapshot("stale", on=20, published=19),
                snapshot("early counter", on=11, published=10, date_snapshot=day(9)),
            ],
            event_counters=[
                *(
                    make_counter_row("added to", 8, 2),
                    make_counter_row("added to", 8, 3, loaded=40),
                ),
                *(
                    make_counter_row("lowered", 8, 7),
                    make_counter_row("lowered", 12, 1),
                ),
                *(
                    make_counter_row("same count", 8, 2),
                    make_counter_row("same count", 12, 2),
                    make_counter_row("same count", 9, 9, loaded=50),
                ),
                *(
                    make_counter_row("stale", 8, 6),
                    make_counter_row("stale", 7, 1, loaded=12),
                ),
                make_counter_row("early counter", 10, 4),
            ],
        )

    def test_merges_late_counters_and_new_listings(self, warehouse, tmp_path):
        refresh_outcomes(warehouse, self.PERIOD, str(tmp_path), through=day(10))
        refreshed_df = refresh_outcomes(warehouse, self.PERIOD, str(tmp_path))
        outcomes = ["updated", "inserted", "updated", "unchanged", "unchanged"]
        assert collect_sorted_tuples(refreshed_df, "reference", "nb_ic", "outcome") == [
            (*row, outcome) for row, outcome in zip(self.FINAL, outcomes)
        ]

    def test_incremental_refresh_is_idempotent_and_recovers_from_failed_commit(
        self, warehouse, tmp_path
    ):
        for cutoff_day in (10, 12, 12, 11):
            refresh_outcomes(
                warehouse, self.PERIOD, str(tmp_path), through=day(cutoff_day)
            )
        with stopping(VersionLog, "commit"), pytest.raises(Stop):
            refresh_outcomes(warehouse, self.PERIOD, str(tmp_path))
        for _ in range(2):
            assert (
                collect_sorted_tuples(
                    refresh_outcomes(warehouse, self.PERIOD, str(tmp_path)),
                    "reference",
                    "nb_ic",
                )
                == self.FINAL
            )

    @pytest.mark.parametrize("lagging", ["listing_snapshots", "event_counters"])
    def test_merges_late_arriving_source_partition(
        self, warehouse_with, tmp_path, lagging
    ):
        tables = {
            "listing_snapshots": [snapshot("old", 4, 3), snapshot("new", 5, 4)],
            "event_counters": [
                make_counter_row("old", 4, 2),
                make_counter_row("old", 5, 9),
                make_counter_row("new", 5, 3),
            ],
        }
        refresh_outcomes(
            warehouse_with(**tables | {lagging: tables[lagging][:1]}),
            self.PERIOD,
            str(tmp_path),
        )
        refreshed_df = refresh_outcomes(
            warehouse_with(**tables), self.PERIOD, str(tmp_path)
        )
        assert collect_sorted_tuples(refreshed_df, "reference", "nb_ic") == [
            ("new", 3),
            ("old", 9),
        ]

    def test_rejects_table_built_for_different_period(self, warehouse, tmp_path):
        refresh_outcomes(warehouse, self.PERIOD, str(tmp_path), through=day(10))
        with pytest.raises(ValueError, match="holds the listings of"):
            refresh_outcomes(warehouse, days(1, 30), str(tmp_path))
