"""Incrementally refresh the listing outcomes table by merging new daily loads."""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from forecourt.config import Period
from forecourt.functions.dates import loaded_on_or_before, partition_date
from forecourt.operators.cohort import get_first_publications, filter_new_listings
from forecourt.operators.events import METRICS, select_valid_events
from forecourt.operators.outcomes import (
    update_totals,
    drop_report_dates,
    compute_listing_totals,
    get_affected_listings,
)
from forecourt.sources.scratch import materialise, workspace
from forecourt.sources.tables import RowLookup, KeyedTable
from forecourt.sources.warehouse import Warehouse

_SNAPSHOTS, _COUNTERS = _SOURCES = "listing_snapshots", "event_counters"


def refresh_outcomes(
    warehouse: Warehouse, period: Period, path: str, through: date | None = None
) -> DataFrame:
    """Merge new loads up to ``through`` into the period's listing outcomes, creating the table on the first run.

    Each source's watermark (its last merged load date) is committed atomically with the rows, and only later
    loads are merged. Interrupted or repeated refreshes therefore never double-count, and one source may lag the
    other. Each source's daily loads must arrive complete and in order; use ``through`` to exclude any that have not.

    Returns the table with each listing's ``outcome``: ``inserted``, ``updated`` or ``unchanged``.
    """

    def merge_new_loads(
        find_existing: RowLookup | None, metadata: dict[str, Any]
    ) -> tuple[DataFrame, dict[str, str]] | None:
        if metadata.get("period", str(period)) != str(period):
            raise ValueError(
                f"{path} holds the listings of {metadata['period']}, not of {period}"
            )
        watermarks = {
            source: date.fromisoformat(metadata[source]) if find_existing else date.min
            for source in _SOURCES
        }
        new_watermarks = {
            source: _last_load_day(warehouse[source], day, through or date.max)
            for source, day in watermarks.items()
        }
        if find_existing and new_watermarks == watermarks:
            return None

        is_new = {
            source: _loaded_between(watermarks[source], new_watermarks[source])
            for source in _SOURCES
        }
        new_listings = materialise(
            _read_new_listings(warehouse, period, is_new[_SNAPSHOTS]), "listings"
        )
        if find_existing:
            new_listings = new_listings.join(
                find_existing(new_listings), "reference", "left_anti"
            )
        # Counters can arrive before their listing. Scanning all loads for them is cheap because
        # only files with events in the new listings' windows are read.
        totals = compute_listing_totals(
            new_listings,
            _read_valid_events(
                warehouse, loaded_on_or_before(new_watermarks[_COUNTERS])
            ),
        )
        if find_existing:
            events = _read_valid_events(warehouse, is_new[_COUNTERS])
            totals = totals.unionByName(
                update_totals(find_existing(get_affected_listings(events)), events)
            )
        return totals, {"period": str(period)} | {
            source: day.isoformat() for source, day in new_watermarks.items()
        }

    table = KeyedTable(warehouse.spark, path, ["reference"])
    previous_df = table.read() if table.exists() else None
    with workspace(warehouse.spark):
        table.merge(merge_new_loads)
    current_df = table.read()
    return _with_merge_outcome(
        current_df, current_df.limit(0) if previous_df is None else previous_df
    )


def _loaded_between(after: date, through: date) -> Column:
    return ~loaded_on_or_before(after) & loaded_on_or_before(through)


def _last_load_day(df: DataFrame, after: date, through: date) -> date:
    return (
        df.filter(_loaded_between(after, through))
        .agg(F.max(partition_date()))
        .first()[0]
        or after
    )


def _read_new_listings(
    warehouse: Warehouse, period: Period, partition_filter: Column
) -> DataFrame:
    return get_first_publications(
        filter_new_listings(
            warehouse["listing_snapshots"].filter(partition_filter), period
        ),
        ["date_snapshot"],
    )


def _read_valid_events(warehouse: Warehouse, partition_filter: Column) -> DataFrame:
    return select_valid_events(
        warehouse["event_counters"].filter(partition_filter), warehouse.market
    )


def _with_merge_outcome(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    counts = struct(*(metric.outcome for metric in METRICS))
    joined_df = drop_report_dates(current_df).join(
        previous_df.select("reference", counts.alias("earlier")), "reference", "left"
    )
    outcome = when(col("earlier").isNull(), "inserted").when(
        col("earlier") != counts, "updated"
    )
    return joined_df.withColumn("outcome", outcome.otherwise("unchanged")).drop(
        "earlier"
    )
