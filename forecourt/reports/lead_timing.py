"""Lead timing reports: counts by horizon and counter series, time to first lead, and price change response."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    inline,
    last,
    least,
    lit,
    max_by,
    product,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from forecourt.config import HORIZON_DAYS, Period
from forecourt.functions.dates import partition_date, within_horizon
from forecourt.functions.missing import null_to_zero
from forecourt.operators.cohort import filter_online
from forecourt.operators.events import (
    LEAD,
    get_latest_counter_values,
    compute_daily_increments,
    deduplicate_daily_reports,
    pack_counter_reports,
    filter_valid_counters,
    select_valid_events,
)
from forecourt.operators.joins import Lookup, left_join_lookups
from forecourt.operators.outcomes import (
    aggregate_daily_counts,
    filter_to_window_bounds,
    join_daily_in_window,
)
from forecourt.plans.listing_tables import listing_outcomes, get_distinct_new_listings
from forecourt.sources.scratch import ensure_materialised
from forecourt.sources.warehouse import Warehouse


def leads_by_horizon(
    warehouse: Warehouse, period: Period, horizons: Sequence[int] = (7, 14, 30, 45)
) -> DataFrame:
    """Return each new listing's cumulative lead count at each horizon, to show how early its outcome is known."""
    daily_counts = aggregate_daily_counts(
        select_valid_events(warehouse["event_counters"], warehouse.market, [LEAD]),
        [LEAD],
    )
    joined = join_daily_in_window(
        get_distinct_new_listings(warehouse, period), daily_counts, max(horizons)
    )
    age_days = datediff("event_date", "date_snapshot")
    horizon_counts = (
        struct(
            lit(days).alias("horizon_days"),
            null_to_zero(max_by("nb_ic", when(age_days <= days, age_days))).alias(
                "leads"
            ),
        )
        for days in horizons
    )
    per_listing = joined.groupBy("reference").agg(
        array(*horizon_counts).alias("readings")
    )
    return per_listing.select("reference", inline("readings"))


def leads_by_series(warehouse: Warehouse, period: Period) -> DataFrame:
    """Count the leads that the last-day rule misses, compared with summing each counter series' latest value."""
    listings = ensure_materialised(
        listing_outcomes(warehouse, period, metrics=[LEAD]), "listings"
    )
    reports = pack_counter_reports(
        filter_valid_counters(warehouse["event_counters"], warehouse.market, [LEAD])
    )
    window_starts = listings.select(
        col("reference").alias("classified_ref"), "date_snapshot"
    )
    joined = left_join_lookups(
        deduplicate_daily_reports(filter_to_window_bounds(reports, listings)),
        Lookup(window_starts, ["classified_ref"]),
    )
    reports_in_window = joined.filter(
        within_horizon(col("event_date"), col("date_snapshot"))
    )
    series_totals = (
        get_latest_counter_values(reports_in_window)
        .groupBy(col("classified_ref").alias("reference"))
        .agg(count("*").alias("n_series"), F.sum("running_total").alias("series_leads"))
    )
    comparison = (
        listings.select("reference", "nb_ic")
        .join(series_totals, "reference", "left")
        .fillna(0)
    )
    return comparison.withColumn("missed_leads", col("series_leads") - col("nb_ic"))


def first_lead_curve(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compute the daily Kaplan-Meier share of new listings still without a lead, per seller type.

    A listing that goes offline without a lead is right-censored on its last day online.
    """
    exit_groups = _compute_exit_days(warehouse, period).groupBy(
        "customer_type", "exit_day"
    )
    exit_counts = exit_groups.agg(
        count("*").alias("leaving"), count("lead_day").alias("with_lead")
    )
    risk_table = (
        exit_counts.withColumn("day_no", explode(sequence(lit(0), lit(HORIZON_DAYS))))
        .groupBy("customer_type", "day_no")
        .agg(
            F.sum(
                when(col("exit_day") >= col("day_no"), col("leaving")).otherwise(0)
            ).alias("at_risk"),
            F.sum(
                when(col("exit_day") == col("day_no"), col("with_lead")).otherwise(0)
            ).alias("first_leads"),
        )
    )
    daily_survival = 1 - null_to_zero(try_divide("first_leads", "at_risk"))
    cumulative_window = Window.partitionBy("customer_type").orderBy("day_no")
    return risk_table.withColumn(
        "share_without_lead", product(daily_survival).over(cumulative_window)
    )


def price_change_response(warehouse: Warehouse, days: int = 7) -> DataFrame:
    """Return each price change of an online listing with lead counts for the ``days`` days before and after it.

    The day of the change counts as after. Prices and leads are merged into at most one row per listing
    and day, then summed over sliding windows, which avoids joining price changes to events.
    """
    prices = filter_online(warehouse["listing_snapshots"]).filter(
        col("price").isNotNull()
    )
    leads = compute_daily_increments(
        filter_valid_counters(warehouse["event_counters"], warehouse.market, [LEAD])
    )
    timeline = (
        prices.select("reference", partition_date().alias("change_date"), "price")
        .unionByName(
            leads.select(
                col("classified_ref").alias("reference"),
                col("event_date").alias("change_date"),
                "increment",
            ),
            allowMissingColumns=True,
        )
        .groupBy("reference", "change_date")
        .agg(F.max("price").alias("new_price"), F.sum("increment").alias("leads"))
        .withColumn("day_no", unix_date("change_date"))
    )
    listing_window = Window.partitionBy("reference").orderBy("day_no")
    preceding_window = listing_window.rowsBetween(Window.unboundedPreceding, -1)
    return timeline.select(
        "reference",
        "change_date",
        last("new_price", ignorenulls=True).over(preceding_window).alias("old_price"),
        "new_price",
        null_to_zero(F.sum("leads").over(listing_window.rangeBetween(-days, -1))).alias(
            "leads_before"
        ),
        null_to_zero(
            F.sum("leads").over(listing_window.rangeBetween(0, days - 1))
        ).alias("leads_after"),
    ).filter(col("new_price") != col("old_price"))


def _compute_exit_days(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compute ``lead_day`` (first lead) and ``exit_day`` (first lead or censoring) per listing with a snapshot date."""
    listings = get_distinct_new_listings(warehouse, period, ["customer_type"]).filter(
        col("date_snapshot").isNotNull()
    )
    lead_dates = (
        select_valid_events(warehouse["event_counters"], warehouse.market, [LEAD])
        .filter(col("nb_occurence_total") > 0)
        .select(col("classified_ref").alias("reference"), "event_date")
        .distinct()
    )
    first_leads = (
        join_daily_in_window(listings, lead_dates)
        .groupBy(*listings.columns)
        .agg(F.min(datediff("event_date", "date_snapshot")).alias("lead_day"))
    )
    last_seen = (
        filter_online(warehouse["listing_snapshots"])
        .groupBy("reference")
        .agg(F.max(partition_date()).alias("seen"))
    )
    days_online = least(
        greatest(datediff("seen", "date_snapshot"), lit(0)), lit(HORIZON_DAYS)
    )
    return first_leads.join(last_seen, "reference").withColumn(
        "exit_day", coalesce("lead_day", days_online)
    )
