"""Outcomes: the sum of a listing's counters on the last day they changed within its window.

Events are first aggregated to one row per listing and day, with one column per metric. This happens
before the shuffle, so even a promoted listing with a third of all counters reaches the join with at
most one row per day, and the counters are scanned once for all three metrics.

A listing's *totals* hold each metric's count (``nb_ic``) and report date (``nb_ic_on``, null if never
reported). This is all the state needed to apply further events incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    date_add,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from forecourt.config import HORIZON_DAYS
from forecourt.functions.dates import within_horizon
from forecourt.functions.missing import null_to_zero
from forecourt.operators.events import METRICS, Metric
from forecourt.sources.scratch import ensure_materialised


def reported_on(metric: Metric) -> str:
    """Return the name of a metric's report date column."""
    return f"{metric.outcome}_on"


def aggregate_daily_counts(
    events: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Sum each metric's counters per listing and ``event_date``, with a ``reported`` bitmask of the metrics present."""
    counts = (
        F.sum(when(col("metric") == metric.flag, col("nb_occurence_total"))).alias(
            metric.outcome
        )
        for metric in metrics
    )
    by_listing_day = events.groupBy(
        col("classified_ref").alias("reference"), "event_date"
    )
    return by_listing_day.agg(*counts, bit_or("metric").alias("reported"))


def filter_to_window_bounds(
    events: DataFrame, listings: DataFrame, days: int = HORIZON_DAYS
) -> DataFrame:
    """Drop events dated before the earliest listing window or after the latest.

    The filter is pushed down to the scan, where Parquet statistics skip out-of-range data.
    """
    bounds = listings.agg(F.min("date_snapshot"), F.max("date_snapshot")).first()
    min_date, max_date = (lit(day).cast("date") for day in bounds)
    return events.filter(col("event_date").between(min_date, date_add(max_date, days)))


def compute_cohort_totals(
    cohort: DataFrame,
    events: DataFrame,
    metrics: Sequence[Metric] = METRICS,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute training labels: each metric's latest count, or null, per listing with events in its window.

    Every cohort row defines a window, and a counter is counted once per window it falls into. Duplicate
    cohort rows are therefore collapsed into a weight instead of each being joined to the events.
    """
    windows = cohort.groupBy("reference", "date_snapshot").agg(
        count("*").alias("copies")
    )
    in_window = (
        aggregate_daily_counts(events, metrics)
        .join(windows, "reference")
        .filter(within_horizon(col("event_date"), col("date_snapshot"), days))
    )
    weighted = in_window.groupBy("reference", "event_date").agg(
        *(
            F.sum(col(metric.outcome) * col("copies")).alias(metric.outcome)
            for metric in metrics
        ),
        bit_or("reported").alias("reported"),
    )
    return weighted.groupBy("reference").agg(
        *(_last_count(metric).alias(metric.outcome) for metric in metrics)
    )


def join_daily_in_window(
    listings: DataFrame, daily: DataFrame, days: int = HORIZON_DAYS
) -> DataFrame:
    """Left-join each listing to the ``daily`` rows dated within its window."""
    listings = ensure_materialised(listings, "listings")
    same_listing = col("reference") == col("_reported_for")
    in_window = within_horizon(col("event_date"), col("date_snapshot"), days)
    daily = filter_to_window_bounds(daily, listings, days).withColumnRenamed(
        "reference", "_reported_for"
    )
    # Force a sort-merge join: both sides grow with the data, and compressed counters look far smaller than they are.
    return listings.join(daily.hint("merge"), same_listing & in_window, "left").drop(
        "_reported_for"
    )


def compute_listing_totals(
    listings: DataFrame,
    events: DataFrame,
    metrics: Sequence[Metric] = METRICS,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Add final totals to ``listings``, which must have one row per ``reference``. Missing counts default to 0."""
    joined = join_daily_in_window(
        listings, aggregate_daily_counts(events, metrics), days
    )
    return joined.groupBy(*listings.columns).agg(
        *(
            null_to_zero(_last_count(metric)).alias(metric.outcome)
            for metric in metrics
        ),
        *(
            F.max(_day_if_reported(metric)).alias(reported_on(metric))
            for metric in metrics
        ),
    )


def get_affected_listings(events: DataFrame) -> DataFrame:
    """Return the ``reference`` of each listing whose totals the events may change."""
    return events.select(col("classified_ref").alias("reference")).distinct()


def update_totals(
    totals: DataFrame, events: DataFrame, days: int = HORIZON_DAYS
) -> DataFrame:
    """Merge new ``events`` into ``totals`` and return only the rows that changed.

    Events from a later day replace a count, those from the same day add to it and earlier ones are
    ignored, so the result does not depend on arrival order.
    """
    metric_columns = [
        name for metric in METRICS for name in (metric.outcome, reported_on(metric))
    ]
    combined = compute_listing_totals(
        totals.withColumnsRenamed({name: f"old_{name}" for name in metric_columns}),
        events,
        days=days,
    )

    merged = {}
    for metric in METRICS:
        count_col = metric.outcome
        date_col = reported_on(metric)
        merged[date_col] = greatest(date_col, f"old_{date_col}")
        new_count = when(col(date_col) == merged[date_col], col(count_col)).otherwise(0)
        old_count = when(
            col(f"old_{date_col}") == merged[date_col], col(f"old_{count_col}")
        ).otherwise(0)
        merged[count_col] = new_count + old_count
    old_values = struct(*(col(f"old_{name}").alias(name) for name in metric_columns))
    return (
        combined.withColumns(merged)
        .filter(struct(*metric_columns) != old_values)
        .select(*totals.columns)
    )


def drop_report_dates(totals: DataFrame) -> DataFrame:
    """Drop the report date columns from ``totals``."""
    return totals.drop(*map(reported_on, METRICS))


def _day_if_reported(metric: Metric) -> Column:
    return when(col("reported").bitwiseAND(metric.flag) != 0, col("event_date"))


def _last_count(metric: Metric) -> Column:
    return max_by(metric.outcome, _day_if_reported(metric))
