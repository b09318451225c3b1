"""Event counters: metric definitions, validation, deduplication and daily increments.

A counter is a running total reported on the days when it changes. It is never summed across days.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, when, xxhash64

from forecourt.config import Marketplace, Period
from forecourt.functions.dates import loaded_during, partition_date
from forecourt.functions.missing import all_not_null
from forecourt.functions.packing import pack_report, unpack_dates, unpack_total
from forecourt.operators.spreading import repartition_by_key


@dataclass(frozen=True)
class Metric:
    """A buyer engagement metric.

    Attributes:
        name: Label used in reports.
        flag: Bit flag in the ``metric`` column, which is numeric because it is checked for every counter row.
        outcome: Name of the column that holds a listing's count.
        event_types: Event types to count.
        page: Page the events must occur on, or ``None`` for any page.
    """

    name: str
    flag: int
    outcome: str
    event_types: tuple[str, ...]
    page: str | None = None

    def matches(self) -> Column:
        """Return whether a counter row belongs to this metric."""
        type_matches = col("event_type").isin(*self.event_types)
        return (
            type_matches
            if self.page is None
            else type_matches & (col("event_page") == self.page)
        )


# Event types and pages for each metric, and the completion codes of valid counters.
LEAD = Metric("lead", 1, "nb_ic", ("PHONE_CLICKED", "EDIT_MAIL_CLICKED"))
IMPRESSION = Metric("impression", 2, "nb_listing", ("CLASSIFIED_DISPLAYED",), "LISTING")
DETAIL = Metric("detail", 4, "nb_detail", ("CLASSIFIED_DISPLAYED",), "DETAIL")
METRICS = (LEAD, IMPRESSION, DETAIL)
VALID_QUALITY_CODES = ("-1", "0")

# Each combination of these columns has its own running total. Null is treated as a key value.
SERIES_KEYS = [
    "classified_ref",
    "event_type",
    "event_page",
    "event_source",
    "completion_quality",
]


def metric_flag(metrics: Sequence[Metric] = METRICS) -> Column:
    """Return the flag of the metric that a counter row matches, or null for other events."""
    return coalesce(*(when(metric.matches(), metric.flag) for metric in metrics))


def with_metric_names(df: DataFrame) -> DataFrame:
    """Replace ``metric`` flags with metric names, defaulting to ``other``."""
    names = (when(col("metric") == metric.flag, metric.name) for metric in METRICS)
    return df.withColumn("metric", coalesce(*names, lit("other")))


def has_valid_quality() -> Column:
    """Return whether a counter's completion code is valid or null."""
    return col("completion_quality").isNull() | col("completion_quality").isin(
        *VALID_QUALITY_CODES
    )


def is_first_party_source(market: Marketplace) -> Column:
    """Return whether a counter comes from the marketplace's own traffic; false for a null source."""
    return col("event_source").isNotNull() & ~col("event_source").isin(
        list(market.excluded_sources)
    )


def filter_valid_counters(
    counters: DataFrame, market: Marketplace, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Filter to valid rows for the given metrics, keeping all columns and adding a ``metric`` flag."""
    matches_any_metric = reduce(or_, (metric.matches() for metric in metrics))
    valid_counters = counters.filter(
        matches_any_metric & has_valid_quality() & is_first_party_source(market)
    )
    return valid_counters.withColumn("metric", metric_flag(metrics))


def select_valid_events(
    counters: DataFrame, market: Marketplace, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Select the listing reference, ``event_date``, counter value and ``metric`` of valid rows."""
    return filter_valid_counters(counters, market, metrics).select(
        "classified_ref",
        col("date_snapshot").alias("event_date"),
        "nb_occurence_total",
        "metric",
    )


def select_metric_events(
    counters: DataFrame, metric: Metric, period: Period, market: Marketplace
) -> DataFrame:
    """Return one metric's valid events loaded during ``period``, including duplicates."""
    return select_valid_events(
        counters.filter(loaded_during(period)), market, [metric]
    ).drop("metric")


def pack_counter_reports(counters: DataFrame) -> DataFrame:
    """Convert complete counter rows to series keys, ``event_date`` and a packed ``report`` that sorts by recency."""
    complete_counters = counters.filter(
        all_not_null("classified_ref", "date_snapshot", "nb_occurence_total")
    )
    report = pack_report(
        col("date_snapshot"), partition_date(), col("nb_occurence_total")
    )
    return complete_counters.select(
        *SERIES_KEYS, col("date_snapshot").alias("event_date"), report.alias("report")
    )


def deduplicate_daily_reports(reports: DataFrame) -> DataFrame:
    """Keep one report per series and event date, preferring the latest load."""
    return _get_sorted_daily_reports(reports).select(
        *SERIES_KEYS, "event_date", "report"
    )


def get_latest_counter_values(reports: DataFrame) -> DataFrame:
    """Return each series' latest report by event date, then load date, then largest total. Supports streaming."""
    latest_reports = reports.groupBy(*SERIES_KEYS).agg(F.max("report").alias("report"))
    event_date, load_date = unpack_dates(col("report"))
    total = unpack_total(col("report")).alias("running_total")
    return latest_reports.select(
        *SERIES_KEYS,
        event_date.alias("event_date"),
        load_date.alias("partition_date"),
        total,
    )


def compute_daily_increments(counters: DataFrame) -> DataFrame:
    """Compute each series' running total per reported day and its increment since the previous report.

    Increments can be summed across days. Counter resets appear as negative increments.
    """
    total = unpack_total(col("report")).alias("running_total")
    daily_totals = _get_sorted_daily_reports(pack_counter_reports(counters)).select(
        "*", total
    )
    increment = col("running_total") - lag("running_total", default=0).over(
        _series_window()
    )
    return daily_totals.select(
        *SERIES_KEYS, "event_date", "running_total", increment.alias("increment")
    )


def _get_sorted_daily_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate daily reports, leaving them ordered so :func:`_series_window` needs no second shuffle or sort."""

    def get_latest_per_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERIES_KEYS, "event_date").agg(
            F.max("report").alias("report")
        )

    repartitioned = repartition_by_key(
        reports.select(*SERIES_KEYS, "event_date", "report"),
        SERIES_KEYS,
        get_latest_per_day,
    )
    hashed = repartitioned.withColumn("_series", xxhash64(*SERIES_KEYS))
    with_next_date = hashed.withColumn(
        "_next_date", lead("event_date").over(_series_window())
    )
    return with_next_date.filter(~col("event_date").eqNullSafe(col("_next_date"))).drop(
        "_next_date"
    )


def _series_window() -> WindowSpec:
    """Return the ordered window over a series. The leading hash avoids comparing IDs, which share a prefix."""
    return Window.partitionBy("_series", *SERIES_KEYS).orderBy("event_date", "report")
