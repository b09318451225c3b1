"""Reports on dealer subscriptions, slot usage, cost per lead and shared stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from forecourt.config import Period
from forecourt.functions.missing import null_to_zero
from forecourt.functions.text import dealer_key
from forecourt.operators.cohort import (
    PUBLICATION_KEY,
    filter_new_listings,
    filter_online,
    get_publications,
)
from forecourt.operators.components import connected_components
from forecourt.operators.dealers import END, SPEND_METRICS, START, billed_lines
from forecourt.operators.events import LEAD
from forecourt.operators.joins import Lookup, left_join_lookups, with_group_aggregates
from forecourt.plans.listing_tables import Subscriptions, listing_outcomes
from forecourt.sources.scratch import materialise
from forecourt.sources.warehouse import Warehouse


def subscription_on_listing_day(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return the seller's slots and spend as of each publication's snapshot date.

    ``differs_from_first_day`` flags rows that differ from the training table, which uses the dealer's first day.
    """
    subscriptions = Subscriptions.during(warehouse, period)
    cohort = filter_new_listings(warehouse["listing_snapshots"], period).withColumn(
        "ccl_numero", dealer_key()
    )
    metrics = struct(*SPEND_METRICS)
    joined = left_join_lookups(
        get_publications(cohort, ["ccl_numero", "date_snapshot"]),
        Lookup(subscriptions.daily_spend(), ["ccl_numero", "date_snapshot"]),
        Lookup(
            subscriptions.first_day_spend().select(
                "ccl_numero", metrics.alias("first_day")
            ),
            ["ccl_numero"],
        ),
    )
    first_day_metrics = struct(
        *(col(f"first_day.{metric}") for metric in SPEND_METRICS)
    )
    return joined.select(
        *PUBLICATION_KEY,
        *SPEND_METRICS,
        (metrics != first_day_metrics).alias("differs_from_first_day"),
    )


def slot_usage(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compare each dealer's online stock with its purchased ad slots per month, to find unused and exceeded plans."""
    subscriptions = Subscriptions.during(warehouse, period)
    stock = (
        filter_online(warehouse["listing_snapshots"])
        .filter(subscriptions.calendar.spans(col("date_snapshot")))
        .groupBy(dealer_key().alias("ccl_numero"), "date_snapshot")
        .agg(count_distinct("reference").alias("stock"))
    )
    daily_usage = subscriptions.daily_spend().join(
        stock, ["ccl_numero", "date_snapshot"], "left"
    )
    slot_count = null_to_zero("nb_place_parking")
    listing_count = null_to_zero("stock")
    monthly_usage = daily_usage.groupBy(
        "ccl_numero", trunc("date_snapshot", "month").alias("month_start")
    ).agg(
        count("*").alias("covered_days"),
        F.sum(slot_count).alias("slot_days"),
        F.sum(listing_count).alias("listing_days"),
        F.max(listing_count).alias("peak_listings"),
        count_if(listing_count > slot_count).alias("days_over"),
    )
    return monthly_usage.withColumn(
        "usage_rate", when(col("slot_days") > 0, col("listing_days") / col("slot_days"))
    )


def cost_per_lead(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compute each dealer's cost per lead on new listings in the period, prorating contract lines by day."""
    contract_lines = billed_lines(
        warehouse["contracts"], warehouse["products"], warehouse.market
    ).filter(
        (col(START) <= col(END))
        & (col(START) <= period.end)
        & (col(END) >= period.start)
    )
    costs = contract_lines.groupBy("ccl_numero").agg(
        F.sum(_prorated_price(period)).alias("cost")
    )
    lead_totals = (
        listing_outcomes(warehouse, period, ["owner_correlation_id"], [LEAD])
        .groupBy(dealer_key().alias("ccl_numero"))
        .agg(count("*").alias("n_listings"), F.sum("nb_ic").alias("leads"))
    )
    dealers = costs.join(lead_totals, "ccl_numero", "left").fillna(
        {"n_listings": 0, "leads": 0}
    )
    return dealers.withColumn(
        "cost_per_lead", try_divide(col("cost").cast("double"), "leads")
    )


def stock_groups(warehouse: Warehouse) -> DataFrame:
    """Group sellers into connected components based on shared vehicles.

    Each seller of a vehicle is linked only to that vehicle's minimum seller ID. This gives the same
    components as linking all pairs, with one edge per seller and vehicle.
    """
    seller_vehicles = warehouse["listing_snapshots"].select(
        dealer_key().alias("seller"), "vehicle_id"
    )
    stock = materialise(
        seller_vehicles.filter(col("seller").isNotNull()).distinct(), "stock"
    )
    edges = with_group_aggregates(
        stock.dropna(subset=["vehicle_id"]),
        ["vehicle_id"],
        first_seller=F.min("seller"),
    )
    components = connected_components(
        edges, "seller", "first_seller"
    ).withColumnRenamed("node", "seller")

    # Attribute each vehicle to its minimum seller ID so it is counted once per group.
    is_first_seller = col("seller") == col("first_seller")
    all_stock = edges.unionByName(
        stock.filter(col("vehicle_id").isNull()), allowMissingColumns=True
    )
    sellers = all_stock.groupBy("seller").agg(
        count_if(is_first_seller).alias("vehicles")
    )
    seller_groups = sellers.join(components, "seller", "left").withColumn(
        "group_id", coalesce("root", "seller")
    )
    with_group_sizes = with_group_aggregates(
        seller_groups, ["group_id"], n_sellers=count("*"), n_vehicles=F.sum("vehicles")
    )
    return with_group_sizes.select("seller", "group_id", "n_sellers", "n_vehicles")


def _prorated_price(period: Period) -> Column:
    """Prorate a contract line's price to the period, rounding to the cent with ties away from zero."""
    overlap_days = (
        datediff(least(END, lit(period.end)), greatest(START, lit(period.start))) + 1
    )
    total_days = datediff(END, START) + 1
    # Cast day counts to low-precision decimals so the quotient keeps enough scale for exact rounding.
    prorated_price = (
        null_to_zero("commande_prix_total")
        * overlap_days.cast("decimal(8,0)")
        / total_days.cast("decimal(8,0)")
    )
    return F.round(prorated_price, 2).cast("decimal(18,2)")
