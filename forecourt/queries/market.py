"""Queries for market stock, listing reach and prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.queries.build import cohort_sql
from forecourt.queries.features import LIST_PRICE_SQL, VERSION_JOIN_CONDITION_SQL
from forecourt.queries.standard import LOAD_DAY_SQL, TRAINING_PERIOD, loaded_during_sql
from forecourt.reports import market
from forecourt.sources.stored_queries import run_query
from forecourt.sources.warehouse import Warehouse


def query_with_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stored query for daily online stock, binding a four-day date range to its parameters."""
    params = {"start_date": date(2024, 7, 30), "end_date": date(2024, 8, 2)}
    return run_query(Warehouse(spark, data_dir), market.ONLINE_STOCK_QUERY, params)


ONLINE_STOCK_SQL = f"""
SELECT {LOAD_DAY_SQL} AS partition_date, customer_type, count(*) AS n_rows, count(DISTINCT reference) AS n_listings
FROM listing_snapshots WHERE f_status_online AND partition_date BETWEEN '2024-07-30' AND '2024-08-02' GROUP BY ALL"""


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count online listings for every day of the training period and flag missing loads."""
    return market.snapshot_calendar(Warehouse(spark, data_dir), TRAINING_PERIOD)


SNAPSHOT_CALENDAR_SQL = f"""
SELECT calendar_date, count(DISTINCT reference) AS n_listings, n_listings = 0 AS is_gap
FROM (
    SELECT date_snapshot AS calendar_date, reference FROM listing_snapshots
    WHERE f_status_online AND date_snapshot IS NOT NULL AND {loaded_during_sql(TRAINING_PERIOD)}
    UNION ALL
    SELECT unnest(generate_series(DATE '{TRAINING_PERIOD.start}', DATE '{TRAINING_PERIOD.end}', INTERVAL 1 DAY))::DATE, NULL)
GROUP BY calendar_date"""


def catalogue_price_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each vehicle's list price as of its first registration date and compute its retained value."""
    return market.retained_value(Warehouse(spark, data_dir), TRAINING_PERIOD)


CATALOGUE_PRICE_ON_DAY_SQL = f"""
SELECT DISTINCT ON (reference, first_online_date) reference, first_online_date, v_version_id, v_specs_price,
    if(v_specs_price > 0, price / v_specs_price, NULL) AS retained_share
FROM ({cohort_sql(TRAINING_PERIOD)})
LEFT JOIN (SELECT * REPLACE ({LIST_PRICE_SQL}), {LOAD_DAY_SQL} AS loaded_on FROM catalogue)
  ON {VERSION_JOIN_CONDITION_SQL} AND loaded_on <= date_snapshot
 AND vehicle_first_circulation_date BETWEEN v_start_date AND ifnull(v_end_date, DATE 'infinity')
ORDER BY loaded_on DESC, v_version_id DESC"""


def approx_trim_asking_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trim index from asking prices across the full snapshot history."""
    return market.asking_price_index(Warehouse(spark, data_dir))


def approx_listing_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of listings with impressions, detail views and leads, per month and overall."""
    return market.listing_reach(Warehouse(spark, data_dir))
