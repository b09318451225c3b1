"""Streaming queries. Each replays its source table in three batches, restarting between batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.dates import partition_date
from forecourt.operators.outcomes import drop_report_dates
from forecourt.plans.listing_tables import get_distinct_new_listings
from forecourt.queries.build import VALID_COUNTERS_SQL, cohort_sql
from forecourt.queries.leads import LISTING_OUTCOMES_SQL, SERIES_SQL
from forecourt.queries.models import saved_cascade
from forecourt.queries.publishing import LATEST_ITEMS_SQL
from forecourt.queries.standard import LOAD_DAY_SQL, TRAINING_PERIOD
from forecourt.sources.scratch import scratch_path
from forecourt.sources.tables import Table
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import counters, listings, predictions
from forecourt.streaming.feeds import ReplayConfig, backfill


def stream_listing_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated cohort of new listings from the daily snapshot stream."""
    return _run_streaming_backfill(
        Warehouse(spark, data_dir), "listing_snapshots", listings.collect_cohort
    )


STREAM_LISTING_COHORT_SQL = f"SELECT DISTINCT * EXCLUDE (vehicle_first_circulation_date) FROM ({cohort_sql(None)})"


def stream_listing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each new listing's 45-day lead, impression and detail view counts from the counter stream."""
    warehouse = Warehouse(spark, data_dir)
    job = partial(
        counters.track_outcomes,
        listings=get_distinct_new_listings(warehouse, TRAINING_PERIOD),
        market=warehouse.market,
    )
    return drop_report_dates(_run_streaming_backfill(warehouse, "event_counters", job))


STREAM_LISTING_OUTCOMES_SQL = LISTING_OUTCOMES_SQL


def stream_latest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value of each counter series from a stream with late, duplicate and corrected rows."""
    return _run_streaming_backfill(
        Warehouse(spark, data_dir), "event_counters", counters.track_latest_counters
    )


STREAM_LATEST_COUNTERS_SQL = f"""
SELECT DISTINCT ON ({SERIES_SQL}) {SERIES_SQL},
    date_snapshot AS event_date, {LOAD_DAY_SQL} AS partition_date, nb_occurence_total AS running_total
FROM event_counters WHERE classified_ref IS NOT NULL AND event_date IS NOT NULL AND running_total IS NOT NULL
ORDER BY event_date DESC, partition_date DESC, running_total DESC"""


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings with impressions, detail views and leads per event date from the counter stream."""
    warehouse = Warehouse(spark, data_dir)
    job = partial(counters.track_daily_activity, market=warehouse.market)
    return _run_streaming_backfill(warehouse, "event_counters", job)


STREAM_DAILY_ACTIVITY_SQL = f"""
SELECT date_snapshot AS event_date, metric, count(*) AS n_reports,
    count(*) FILTER (partition_date > date_snapshot) AS n_late, count(DISTINCT classified_ref) AS n_listings
FROM (SELECT DISTINCT * FROM ({VALID_COUNTERS_SQL}))
WHERE classified_ref IS NOT NULL AND date_snapshot IS NOT NULL GROUP BY ALL"""


def stream_prediction_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of prediction items into the keyed store, keeping the latest item per listing."""
    store_path = scratch_path(spark, "predictions")
    rejects_path = scratch_path(spark, "rejects")
    job = partial(predictions.apply_items, path=store_path, rejects_path=rejects_path)
    backfill(
        Warehouse(spark, data_dir),
        "prediction_items",
        job,
        redelivery=ReplayConfig(col("put_id")),
    )
    return Table(spark, store_path).read()


STREAM_PREDICTION_UPSERTS_SQL = LATEST_ITEMS_SQL


def stream_score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new listing with the saved two-stage models when its snapshot for the day after publication arrives."""
    warehouse = Warehouse(spark, data_dir)
    job = partial(listings.score_new_listings, cascade=saved_cascade(warehouse))
    return _run_streaming_backfill(warehouse, "listing_snapshots", job)


def _run_streaming_backfill(
    warehouse: Warehouse, table: str, job: Callable[..., DataStreamWriter]
) -> DataFrame:
    """Backfill a streaming job by replaying ``table`` by load date, and return the keyed output table."""
    path = scratch_path(warehouse.spark, "streamed")
    backfill(
        warehouse,
        table,
        partial(job, path=path),
        redelivery=ReplayConfig(unix_date(partition_date())),
    )
    return Table(warehouse.spark, path).read()
