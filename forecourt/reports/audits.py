"""Audits of the training build: filtered rows, join fan-out, label truncation and key skew."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    greatest,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from forecourt.config import Period
from forecourt.functions.dates import loaded_during, within_horizon
from forecourt.functions.text import dealer_key
from forecourt.operators.cohort import filter_new_listings
from forecourt.operators.events import (
    LEAD,
    is_first_party_source,
    has_valid_quality,
    metric_flag,
    select_valid_events,
    with_metric_names,
)
from forecourt.operators.joins import Lookup, left_join_lookups
from forecourt.operators.listing_table import get_distinct_options
from forecourt.operators.outcomes import drop_report_dates, compute_listing_totals
from forecourt.plans.listing_tables import Subscriptions, get_distinct_new_listings
from forecourt.sources.scratch import ensure_materialised
from forecourt.sources.warehouse import Warehouse

# Tables prone to data skew, mapped to their key column.
SKEWED_KEYS = {
    "event_counters": "classified_ref",
    "listing_snapshots": "owner_correlation_id",
    "contracts": "ccl_numero",
}


def event_filter_audit(warehouse: Warehouse, period: Period) -> DataFrame:
    """Count event counter rows by metric and ``fate``: the first filter that drops the row, or ``in_window``."""
    drop_reason = (
        when(~loaded_during(period), "out_of_range")
        .when(col("metric").isNull(), "other_event")
        .when(~has_valid_quality(), "bad_quality")
        .when(col("event_source").isNull(), "null_source")
        .when(~is_first_party_source(warehouse.market), "excluded_source")
    )
    # Only valid rows keep their listing and date keys, so dropped rows aggregate to a few counts before the join.
    is_valid = col("dropped_by").isNull()
    event_counts = (
        warehouse["event_counters"]
        .withColumn("metric", metric_flag())
        .withColumn("dropped_by", drop_reason)
        .groupBy(
            "metric",
            "dropped_by",
            when(is_valid, col("classified_ref")).alias("reference"),
            when(is_valid, col("date_snapshot")).alias("event_date"),
        )
        .count()
    )
    # A listing can be published at most once a day, so the period length bounds the size of the collected set.
    cohort = filter_new_listings(warehouse["listing_snapshots"], period)
    window_starts = cohort.groupBy("reference").agg(
        collect_set("date_snapshot").alias("starts")
    )
    filter_status = (
        when(~is_valid, col("dropped_by"))
        .when(col("starts").isNull(), "not_in_cohort")
        .when(
            exists("starts", lambda start: within_horizon(col("event_date"), start)),
            "in_window",
        )
        .otherwise("outside_window")
    )
    joined = event_counts.join(window_starts, "reference", "left")
    return with_metric_names(
        joined.groupBy("metric", filter_status.alias("fate")).agg(
            F.sum("count").alias("n_rows")
        )
    )


def fanout_audit(warehouse: Warehouse, period: Period) -> DataFrame:
    """Find listings that fan out to multiple training rows, and the input that causes it.

    Multiplies per-key row counts instead of materialising the duplicated rows.
    """
    cohort = filter_new_listings(warehouse["listing_snapshots"], period)
    cohort_counts = cohort.groupBy(
        "reference", "vehicle_id", dealer_key().alias("ccl_numero")
    ).count()
    option_counts = (
        get_distinct_options(warehouse["vehicles"])
        .groupBy("vehicle_id")
        .agg(count("*").alias("option_rows"))
    )
    tiers = Subscriptions.during(warehouse, period).first_day_tiers()
    joined = left_join_lookups(
        cohort_counts,
        Lookup(option_counts, ["vehicle_id"]),
        Lookup(
            tiers.groupBy("ccl_numero").agg(count("*").alias("tier_rows")),
            ["ccl_numero"],
        ),
    ).fillna({"option_rows": 0, "tier_rows": 0})
    training_row_count = (
        col("count") * greatest("option_rows", lit(1)) * greatest("tier_rows", lit(1))
    )
    listings = joined.groupBy("reference").agg(
        F.sum("count").alias("cohort_rows"),
        F.max("option_rows").alias("max_option_rows"),
        F.max("tier_rows").alias("max_tier_rows"),
        F.sum(training_row_count).alias("training_rows"),
    )
    return listings.filter(col("training_rows") > 1)


def label_truncation_audit(warehouse: Warehouse, period: Period) -> DataFrame:
    """Report, per publication week, the leads missing from labels because counters loaded after the period are excluded.

    ``n_flipped`` counts the listings for which truncation changes whether they had any lead. Weeks with
    a high count should be excluded from training or given a longer event period.
    """
    listings = ensure_materialised(
        get_distinct_new_listings(warehouse, period, ["first_online_date"]), "listings"
    )
    counters = warehouse["event_counters"]

    def with_leads(
        df: DataFrame, event_counters: DataFrame, output_column: str
    ) -> DataFrame:
        totals = compute_listing_totals(
            df, select_valid_events(event_counters, warehouse.market, [LEAD]), [LEAD]
        )
        return drop_report_dates(totals).withColumnRenamed(LEAD.outcome, output_column)

    comparison = with_leads(
        with_leads(listings, counters.filter(loaded_during(period)), "labelled"),
        counters,
        "full",
    )
    return comparison.groupBy(
        trunc("first_online_date", "week").alias("week_start")
    ).agg(
        count("*").alias("n_listings"),
        count_if(col("labelled") != col("full")).alias("n_changed"),
        count_if((col("labelled") == 0) != (col("full") == 0)).alias("n_flipped"),
        F.sum("labelled").alias("labelled_leads"),
        F.sum("full").alias("full_leads"),
    )


def flooding_keys(
    warehouse: Warehouse, share: float = 0.01, keys: Mapping[str, str] = SKEWED_KEYS
) -> DataFrame:
    """Find skewed keys: values that account for at least ``share`` of their key column's non-null rows."""
    frequent_value_dfs = (
        find_frequent_values(warehouse[table], column, share)
        for table, column in keys.items()
    )
    return reduce(DataFrame.unionByName, frequent_value_dfs)


def find_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find values that account for at least ``share`` of a column's non-null rows, without shuffling the column.

    A Misra-Gries summary with ``2 / share`` counters yields candidates with no false negatives.
    A second scan counts the candidates exactly and groups all other values into one bucket.
    """
    values = df.select(col(column).alias("value")).filter(col("value").isNotNull())
    candidates = values.freqItems(["value"], share / 2).select(
        explode("value_freqItems").alias("key_value")
    )
    value_counts = (
        values.join(broadcast(candidates), col("value") == col("key_value"), "left")
        .groupBy("key_value")
        .agg(count("*").alias("n_rows"))
        .agg(
            collect_list(struct("key_value", "n_rows")).alias("counts"),
            F.sum("n_rows").alias("total_rows"),
        )
        .select(lit(column).alias("key_column"), inline("counts"), "total_rows")
    )
    return value_counts.filter(
        col("key_value").isNotNull() & (col("n_rows") / col("total_rows") >= share)
    )
