"""Run the training build as a resumable pipeline of twelve stages, each written to a table for inspection."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from forecourt.config import Period
from forecourt.operators.cohort import filter_new_listings
from forecourt.operators.events import DETAIL, IMPRESSION, LEAD, select_metric_events
from forecourt.operators.listing_table import build_listing_parts, get_distinct_options
from forecourt.operators.outcomes import compute_cohort_totals
from forecourt.plans.listing_tables import Subscriptions
from forecourt.plans.runs import Run
from forecourt.session import run_concurrently
from forecourt.sources.tables import Table
from forecourt.sources.warehouse import Warehouse

# Stages in execution order. Stages within a group depend only on earlier groups and run concurrently.
_STAGE_GROUPS = (
    (
        "listing_cohort",
        "catalogue_extract",
        "vehicle_options",
        "impression_events",
        "detail_events",
        "lead_events",
        "dealer_tier",
        "dealer_spend",
    ),
    ("impressions_45d", "detail_views_45d", "leads_45d"),
    ("build_training_table",),
)
STAGES = tuple(stage for group in _STAGE_GROUPS for stage in group)

_EVENT_STAGES = {
    "lead_events": LEAD,
    "impression_events": IMPRESSION,
    "detail_events": DETAIL,
}

# Maps each 45-day aggregation stage to its input event stage and output column.
_TOTAL_STAGES = {
    "leads_45d": ("lead_events", "total_ic"),
    "impressions_45d": ("impression_events", "total_listing"),
    "detail_views_45d": ("detail_events", "total_detail"),
}


def build_stage(
    warehouse: Warehouse, period: Period, stage: str, output_path: str
) -> DataFrame:
    """Compute one stage directly from the sources, write it to ``output_path`` and return the reloaded table."""
    return Table(warehouse.spark, output_path).replace(
        _compute_stage(warehouse, period, {}, stage)
    )


def build_stages(
    warehouse: Warehouse,
    period: Period,
    output_dir: str,
    through: int = len(STAGES),
    resume: bool = True,
) -> dict[str, DataFrame]:
    """Write the first ``through`` stages under ``output_dir`` and return them keyed by name.

    Rerunning an interrupted build reuses its completed stages; ``resume=False`` rebuilds them.
    """
    run = Run(warehouse.spark, output_dir, (warehouse, period), resume)
    stored: dict[str, DataFrame] = {}

    def write_stage(stage: str) -> DataFrame:
        return run.table(
            stage, partial(_compute_stage, warehouse, period, stored, stage)
        )

    for group in _STAGE_GROUPS:
        selected_stages = [stage for stage in group if stage in STAGES[:through]]
        stored.update(
            zip(
                selected_stages,
                run_concurrently(
                    warehouse.spark,
                    *(partial(write_stage, stage) for stage in selected_stages),
                ),
            )
        )
    if len(stored) == len(STAGES):
        run.finish()
    return stored


def get_stage_sizes(stored: dict[str, DataFrame]) -> DataFrame:
    """Return the number, name, row count and column count of each stored stage."""
    size_dfs = (
        df.select(
            lit(STAGES.index(stage) + 1).alias("stage_no"),
            lit(stage).alias("stage"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for stage, df in stored.items()
    )
    return reduce(DataFrame.unionByName, size_dfs)


def _compute_stage(
    warehouse: Warehouse, period: Period, stored: Mapping[str, DataFrame], stage: str
) -> DataFrame:
    """Return a stage's DataFrame. Upstream stages are read from ``stored``, or computed recursively if absent."""
    if stage in stored:
        return stored[stage]
    get_upstream = partial(_compute_stage, warehouse, period, stored)
    if stage in _EVENT_STAGES:
        return select_metric_events(
            warehouse["event_counters"], _EVENT_STAGES[stage], period, warehouse.market
        )
    if stage in _TOTAL_STAGES:
        events_stage, total_column = _TOTAL_STAGES[stage]
        metric = _EVENT_STAGES[events_stage]
        events_df = get_upstream(events_stage).withColumn("metric", lit(metric.flag))
        return compute_cohort_totals(
            get_upstream("listing_cohort"), events_df, [metric]
        ).withColumnRenamed(metric.outcome, total_column)
    match stage:
        case "listing_cohort":
            return filter_new_listings(warehouse["listing_snapshots"], period)
        case "catalogue_extract":
            return warehouse["catalogue"]
        case "vehicle_options":
            return get_distinct_options(warehouse["vehicles"])
        case "dealer_tier":
            return Subscriptions.during(warehouse, period).first_day_tiers()
        case "dealer_spend":
            return Subscriptions.during(warehouse, period).first_day_spend()
        case "build_training_table":
            input_dfs = map(
                get_upstream,
                ("listing_cohort", "vehicle_options", "dealer_tier", "dealer_spend"),
            )
            return build_listing_parts(*input_dfs, _merge_totals(get_upstream)).joined()
    raise ValueError(f"There is no stage {stage!r}; choose from {', '.join(STAGES)}")


def _merge_totals(get_upstream: Callable[[str], DataFrame]) -> DataFrame:
    """Full outer join the three narrow totals tables so that the wide table is joined to them only once."""
    outcome_dfs = (
        get_upstream(stage).withColumnRenamed(
            total_column, _EVENT_STAGES[events_stage].outcome
        )
        for stage, (events_stage, total_column) in _TOTAL_STAGES.items()
    )
    return reduce(
        lambda left, right: left.join(right, "reference", "full"), outcome_dfs
    )
