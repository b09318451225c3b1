"""Build the training and inference tables, and the warehouse views they share with the reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from forecourt.config import Period
from forecourt.functions.dates import loaded_during
from forecourt.operators import dealers
from forecourt.operators.calendar import Calendar
from forecourt.operators.cohort import get_first_publications, filter_new_listings
from forecourt.operators.events import METRICS, Metric, select_valid_events
from forecourt.operators.listing_table import (
    ListingParts,
    build_listing_parts,
    get_distinct_options,
)
from forecourt.operators.outcomes import (
    compute_cohort_totals,
    drop_report_dates,
    compute_listing_totals,
)
from forecourt.session import run_concurrently
from forecourt.sources.schemas import LISTING, LISTING_SNAPSHOTS
from forecourt.sources.scratch import materialise, workspace
from forecourt.sources.tables import Table
from forecourt.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Subscriptions:
    """Active dealer contract lines and the calendar for one period."""

    packs: DataFrame
    billed: DataFrame
    calendar: Calendar

    @classmethod
    def during(cls, warehouse: Warehouse, period: Period) -> Subscriptions:
        """Load the contract lines and calendar once for reuse by all subscription views."""
        contract_args = warehouse["contracts"], warehouse["products"], warehouse.market
        line_tasks = partial(dealers.pack_lines, *contract_args), partial(
            dealers.billed_lines, *contract_args
        )
        calendar_task = partial(
            Calendar.of_snapshots, warehouse["listing_snapshots"], period
        )
        return cls(*run_concurrently(warehouse.spark, *line_tasks, calendar_task))

    def first_day_tiers(self) -> DataFrame:
        """Return each dealer's tiers on its first day with a pack."""
        return dealers.first_day_tiers(self.packs, self.calendar)

    def first_day_spend(self) -> DataFrame:
        """Return each dealer's slots and spend on its first billed day."""
        return dealers.first_day_spend(self.billed, self.calendar)

    def daily_spend(self) -> DataFrame:
        """Return each dealer's slots and spend for every billed day."""
        return dealers.daily_spend(self.billed, self.calendar)

    def tier_history(self) -> DataFrame:
        """Return each dealer's contiguous date ranges per tier."""
        return dealers.tier_history(self.packs, self.calendar)


def prepare_table_parts(
    warehouse: Warehouse,
    period: Period,
    columns: Sequence[str],
    metrics: Sequence[Metric] = (),
    event_period: Period | None = None,
) -> ListingParts:
    """Materialise the period's new listings and build lookups for their options, ``metrics`` and subscriptions."""

    def read_listings() -> tuple[DataFrame, DataFrame]:
        cohort = materialise(
            filter_new_listings(warehouse["listing_snapshots"], period, columns),
            "cohort",
        )
        return cohort, get_distinct_options(warehouse["vehicles"], cohort)

    read_tasks = read_listings, partial(Subscriptions.during, warehouse, period)
    (cohort, options), subscriptions = run_concurrently(warehouse.spark, *read_tasks)
    counters = warehouse["event_counters"].filter(loaded_during(event_period or period))
    outcomes = (
        compute_cohort_totals(
            cohort, select_valid_events(counters, warehouse.market, metrics), metrics
        )
        if metrics
        else None
    )
    return build_listing_parts(
        cohort,
        options,
        subscriptions.first_day_tiers(),
        subscriptions.first_day_spend(),
        outcomes,
    )


def build_training_rows(
    warehouse: Warehouse, period: Period, event_period: Period | None = None
) -> DataFrame:
    """Return the period's new listings with their options, 45-day outcomes and seller subscription.

    To prevent data leakage, only counters loaded during the period are included, which truncates the window
    for the latest listings. Pass a longer ``event_period`` to cover their full 45 days.
    """
    return prepare_table_parts(
        warehouse, period, LISTING.names, METRICS, event_period
    ).joined()


def build_inference_rows(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return the period's new listings with options and subscriptions for scoring. No event counters are read."""
    return prepare_table_parts(warehouse, period, LISTING.names).joined()


def build_training_table(
    warehouse: Warehouse,
    period: Period,
    output_path: str,
    event_period: Period | None = None,
) -> DataFrame:
    """Write the result of :func:`build_training_rows` to ``output_path`` and return the reloaded table."""
    with workspace(warehouse.spark):
        return Table(warehouse.spark, output_path).replace(
            build_training_rows(warehouse, period, event_period)
        )


def build_inference_table(
    warehouse: Warehouse, period: Period, output_path: str
) -> DataFrame:
    """Write the result of :func:`build_inference_rows` to ``output_path`` and return the reloaded table."""
    with workspace(warehouse.spark):
        return Table(warehouse.spark, output_path).replace(
            build_inference_rows(warehouse, period)
        )


def get_distinct_new_listings(
    warehouse: Warehouse, period: Period, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return one row per new listing in the period, with ``reference``, ``date_snapshot`` and ``attributes``."""
    cohort = filter_new_listings(
        warehouse["listing_snapshots"], period, LISTING_SNAPSHOTS.names
    )
    return get_first_publications(cohort, ["date_snapshot", *attributes])


def listing_outcomes(
    warehouse: Warehouse,
    period: Period,
    attributes: Sequence[str] = (),
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Build the base table for reports: :func:`get_distinct_new_listings` with full 45-day event counts.

    Unlike the training labels, these counts use counters from any load date, count each listing once
    and are never null.
    """
    events = select_valid_events(warehouse["event_counters"], warehouse.market, metrics)
    return drop_report_dates(
        compute_listing_totals(
            get_distinct_new_listings(warehouse, period, attributes), events, metrics
        )
    )
