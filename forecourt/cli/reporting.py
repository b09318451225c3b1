"""Commands for running reports over any date range, predefined queries and ad hoc SQL."""

from __future__ import annotations

from argparse import Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from forecourt.cli.options import (
    Commands,
    date_option,
    write_or_preview,
    option,
    output_options,
    key_value_option,
    period_from_options,
    warehouse_from_options,
    warehouse_options,
)
from forecourt.operators.events import compute_daily_increments
from forecourt.plans.listing_tables import Subscriptions, listing_outcomes
from forecourt.queries.index import all_queries
from forecourt.reports import audits, dealers, lead_rates, lead_timing, market
from forecourt.sources.stored_queries import run_query

commands = Commands()

PERIOD_REPORTS = {
    "listing-outcomes": listing_outcomes,
    "leads-by-horizon": lead_timing.leads_by_horizon,
    "leads-by-series": lead_timing.leads_by_series,
    "first-lead-curve": lead_timing.first_lead_curve,
    "engagement-funnel": lead_rates.engagement_funnel,
    "lead-rate-by-feature": lead_rates.lead_rate_by_feature,
    "lead-rate-by-option": lead_rates.lead_rate_by_option,
    "lead-rate-by-tier": lead_rates.lead_rate_by_tier,
    "lead-rate-factors": lead_rates.lead_rate_factors,
    "outcome-quantiles": lead_rates.outcome_quantiles,
    "daily-spend": lambda warehouse, period: Subscriptions.during(
        warehouse, period
    ).daily_spend(),
    "tier-history": lambda warehouse, period: Subscriptions.during(
        warehouse, period
    ).tier_history(),
    "subscription-on-listing-day": dealers.subscription_on_listing_day,
    "slot-usage": dealers.slot_usage,
    "cost-per-lead": dealers.cost_per_lead,
    "snapshot-calendar": market.snapshot_calendar,
    "retained-value": market.retained_value,
    "event-filter-audit": audits.event_filter_audit,
    "fanout-audit": audits.fanout_audit,
}

HISTORY_REPORTS = {
    "daily-increments": lambda warehouse: compute_daily_increments(
        warehouse["event_counters"]
    ),
    "price-change-response": lead_timing.price_change_response,
    "stock-groups": dealers.stock_groups,
    "listing-reach": market.listing_reach,
    "asking-price-index": market.asking_price_index,
    "flooding-keys": audits.flooding_keys,
}


@commands.add(
    option(
        "name",
        "one of %(choices)s",
        choices=[*PERIOD_REPORTS, *HISTORY_REPORTS],
        metavar="NAME",
    ),
    warehouse_options,
    date_option(
        "--start", "first load day, for the reports on a period", required=False
    ),
    date_option("--end", "last load day, included", required=False),
    output_options,
)
def report(spark: SparkSession, options: Namespace) -> None:
    """Run a report on a period's listings or on the full history."""
    warehouse = warehouse_from_options(spark, options)
    if options.name in HISTORY_REPORTS:
        if options.start or options.end:
            raise SystemExit(
                f"{options.name} covers the whole history and takes no dates"
            )
        write_or_preview(HISTORY_REPORTS[options.name](warehouse), options)
    elif options.start and options.end:
        write_or_preview(
            PERIOD_REPORTS[options.name](warehouse, period_from_options(options)),
            options,
        )
    else:
        raise SystemExit(f"{options.name} needs --start and --end")


@commands.add(
    option("name", "one of %(choices)s", choices=sorted(all_queries()), metavar="NAME"),
    option(
        "--data", "folder that holds <table>.parquet", required=True, metavar="PATH"
    ),
    output_options,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query with the default dates and settings."""
    write_or_preview(all_queries()[options.name](spark, options.data), options)


@commands.add(
    option("statement", "the SQL text, or @FILE"),
    warehouse_options,
    key_value_option("--value", "the value of the parameter :NAME"),
    output_options,
)
def sql(spark: SparkSession, options: Namespace) -> None:
    """Run one SQL statement over the input tables, with named parameters."""
    statement = options.statement
    if statement.startswith("@"):
        statement = Path(statement[1:]).read_text(encoding="utf-8")
    write_or_preview(
        run_query(
            warehouse_from_options(spark, options), statement, dict(options.value)
        ),
        options,
    )
