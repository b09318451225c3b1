"""Lead rate reports by model, listing feature, optional equipment and subscription tier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    grouping,
    lit,
    percentile,
    percentile_approx,
    try_divide,
    when,
)

from forecourt.config import Period
from forecourt.functions.colours import base_colour
from forecourt.functions.dates import DAYS_PER_YEAR
from forecourt.functions.missing import null_to_zero
from forecourt.functions.options import option_names
from forecourt.functions.text import dealer_key
from forecourt.operators.events import IMPRESSION, LEAD, METRICS
from forecourt.operators.factors import fit_factors
from forecourt.operators.joins import Lookup, inner_join_lookup
from forecourt.operators.paints import PAINT_COLUMN
from forecourt.operators.row_features import (
    lowercase_text,
    with_day_differences,
    with_text_codes,
)
from forecourt.plans.listing_tables import Subscriptions, listing_outcomes
from forecourt.sources.scratch import materialise
from forecourt.sources.warehouse import Warehouse

_TEXT_CODE_INPUTS = ["zip_code", "vehicle_motorization"]


def engagement_funnel(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compute the funnel from impressions to detail views to leads, per model, per make and overall."""
    group_cols = ["vehicle_make", "vehicle_model"]
    listings = lowercase_text(listing_outcomes(warehouse, period, group_cols))
    model_totals = listings.groupBy(*group_cols).agg(
        *_listing_counts(),
        F.sum("nb_listing").alias("impressions"),
        F.sum("nb_detail").alias("detail_views"),
        F.sum("nb_ic").alias("leads"),
    )
    metric_cols = model_totals.columns[len(group_cols) :]
    sum_exprs = [null_to_zero(F.sum(name)).alias(name) for name in metric_cols]
    # A rollup of empty input has no grand total row, so add an all-null row to guarantee one.
    padded = model_totals.unionByName(
        warehouse.spark.range(1).drop("id"), allowMissingColumns=True
    )
    level = when(grouping("vehicle_make") == 1, "all").when(
        grouping("vehicle_model") == 1, "make"
    )
    rollup_totals = padded.rollup(*group_cols).agg(
        level.otherwise("model").alias("level"), *sum_exprs
    )
    return rollup_totals.filter(
        (col("level") == "all") | (col("n_listings") > 0)
    ).select(
        "level",
        *group_cols,
        *metric_cols,
        try_divide("detail_views", "impressions").alias("view_rate"),
        try_divide("leads", "detail_views").alias("lead_rate"),
    )


def lead_rate_by_feature(warehouse: Warehouse, period: Period) -> DataFrame:
    """Aggregate leads by postcode area, motor type, colour, vehicle age and warranty status in one pass."""
    date_cols = [
        "constructor_warranty_end_date",
        "vehicle_first_circulation_date",
        "vehicle_year",
    ]
    listings = listing_outcomes(
        warehouse, period, [*_TEXT_CODE_INPUTS, PAINT_COLUMN, *date_cols], [LEAD]
    )
    features = with_day_differences(with_text_codes(lowercase_text(listings))).select(
        "nb_ic",
        "zip_prefix",
        "motor_type",
        base_colour(col(PAINT_COLUMN)).alias("color"),
        floor(col("diff_circulation") / DAYS_PER_YEAR)
        .cast("string")
        .alias("age_years"),
        when(col("diff_warranty") >= 0, "yes")
        .when(col("diff_warranty") < 0, "no")
        .alias("under_warranty"),
    )
    return (
        features.unpivot("nb_ic", None, "feature", "feature_value")
        .groupBy("feature", "feature_value")
        .agg(*_listing_counts(), avg("nb_ic").alias("mean_leads"))
    )


def lead_rate_by_option(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compute mean leads per equipment option and the ``lift`` over the mean of all listings."""
    listings = listing_outcomes(warehouse, period, ["vehicle_id"], [LEAD])
    vehicle_totals = materialise(
        listings.groupBy("vehicle_id").agg(
            *_listing_counts(), F.sum("nb_ic").alias("leads")
        )
    )
    mean_leads = F.sum("leads") / F.sum("n_listings")

    option_lists = inner_join_lookup(
        warehouse["vehicles"].select("vehicle_id", "options"),
        Lookup(vehicle_totals, ["vehicle_id"]),
    ).distinct()
    exploded = (
        option_lists.withColumn("option_name", explode(option_names(col("options"))))
        .drop("options")
        .distinct()
    )
    count_exprs = (F.sum(name).alias(name) for name in ("n_listings", "n_with_lead"))
    option_stats = exploded.groupBy("option_name").agg(
        *count_exprs, mean_leads.alias("mean_leads")
    )
    return option_stats.withColumn(
        "lift", try_divide("mean_leads", vehicle_totals.agg(mean_leads).scalar())
    )


def lead_rate_by_tier(warehouse: Warehouse, period: Period) -> DataFrame:
    """Aggregate impressions and leads by subscription tier, grouping sellers without a pack separately.

    Listings are pre-aggregated by seller and lead count so that large dealers do not skew the join.
    The exact median is computed from that histogram.
    """
    histogram = (
        listing_outcomes(
            warehouse, period, ["owner_correlation_id"], [LEAD, IMPRESSION]
        )
        .groupBy(dealer_key().alias("ccl_numero"), "nb_ic")
        .agg(*_listing_counts(), F.sum("nb_listing").alias("impressions"))
    )
    tiers = Subscriptions.during(warehouse, period).first_day_tiers()
    seller_tiers = tiers.select(
        "ccl_numero", "niveau_pack", lit(True).alias("has_pack")
    ).distinct()
    listing_count = F.sum("n_listings")
    return (
        histogram.join(seller_tiers, "ccl_numero", "left")
        .fillna({"has_pack": False})
        .groupBy("has_pack", "niveau_pack")
        .agg(
            count_distinct("ccl_numero").alias("n_sellers"),
            listing_count.alias("n_listings"),
            F.sum("n_with_lead").alias("n_with_lead"),
            (F.sum("impressions") / listing_count).alias("mean_impressions"),
            (F.sum(col("nb_ic") * col("n_listings")) / listing_count).alias(
                "mean_leads"
            ),
            percentile("nb_ic", 0.5, col("n_listings")).alias("median_leads"),
        )
    )


def lead_rate_factors(
    warehouse: Warehouse, period: Period, sweeps: int = 10
) -> DataFrame:
    """Estimate the separate effects of make, motor type and postcode area on leads, which raw means confound."""
    listings = listing_outcomes(
        warehouse, period, ["vehicle_make", *_TEXT_CODE_INPUTS], [LEAD]
    )
    feature_cols = ["vehicle_make", "motor_type", "zip_prefix"]
    factors = fit_factors(
        with_text_codes(lowercase_text(listings)), feature_cols, "nb_ic", sweeps
    )
    return factors.withColumnsRenamed({"rows": "n_listings", "total": "leads"})


def outcome_quantiles(
    warehouse: Warehouse, period: Period, rank_error: float = 0.0005
) -> DataFrame:
    """Approximate the p50, p90 and p99 of 45-day counts per vehicle category using mergeable quantile sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    metric_cols = [col(metric.outcome).alias(metric.name) for metric in METRICS]
    percentiles = percentile_approx(
        "count", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        listing_outcomes(warehouse, period, ["vehicle_category"])
        .unpivot("vehicle_category", metric_cols, "metric", "count")
        .groupBy("vehicle_category", "metric")
        .agg(
            count("*").alias("n_listings"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _listing_counts() -> list[Column]:
    return [
        count("*").alias("n_listings"),
        count_if(col("nb_ic") > 0).alias("n_with_lead"),
    ]
