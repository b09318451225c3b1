"""Queries for listing outcomes, lead timing and lead rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.config import Period
from forecourt.operators.events import compute_daily_increments
from forecourt.plans import listing_tables
from forecourt.plans.outcome_table import refresh_outcomes
from forecourt.queries.build import DEALER_TIER_SQL, VALID_COUNTERS_SQL, cohort_sql
from forecourt.queries.standard import LOAD_DAY_SQL, TRAINING_PERIOD, loaded_during_sql
from forecourt.queries.text import (
    DAY_DIFFERENCES_SQL,
    OPTION_FLAGS_SQL,
    QUOTED_STRING_PATTERN,
    cleaned_sql,
    paints_sql,
)
from forecourt.reports import lead_rates, lead_timing
from forecourt.sources.scratch import scratch_path
from forecourt.sources.warehouse import Warehouse

_LEAD_COUNTERS_SQL = f"SELECT * FROM ({VALID_COUNTERS_SQL}) WHERE metric = 'lead'"
_LISTING_COUNTS_SQL = (
    "count(*) AS n_listings, count(*) FILTER (nb_ic > 0) AS n_with_lead"
)
SERIES_SQL = "classified_ref, event_type, event_page, event_source, completion_quality"


def listing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per new listing with its full 45-day lead, impression and detail view counts."""
    return listing_tables.listing_outcomes(Warehouse(spark, data_dir), TRAINING_PERIOD)


def outcomes_sql(
    period: Period, horizon_days: int = 45, loads: Period = Period(date.min, date.max)
) -> str:
    """Build SQL for the attributes and outcome counts of new listings in ``period``, using data loaded in ``loads``."""
    return f"""
    WITH listings AS (
        SELECT DISTINCT ON (reference) * FROM ({cohort_sql(period)})
        WHERE first_online_date < DATE '{loads.end}' ORDER BY first_online_date),
    last_reports AS (
        SELECT reference, metric, nb_occurence_total AS total
        FROM listings JOIN ({VALID_COUNTERS_SQL}) counter ON classified_ref = reference
        WHERE counter.date_snapshot - listings.date_snapshot BETWEEN 0 AND {horizon_days}
          AND {loaded_during_sql(loads)}
        QUALIFY counter.date_snapshot = max(counter.date_snapshot) OVER (PARTITION BY reference, metric))
    SELECT listings.*,
        ifnull(sum(total) FILTER (metric = 'lead'), 0)::BIGINT AS nb_ic,
        ifnull(sum(total) FILTER (metric = 'impression'), 0)::BIGINT AS nb_listing,
        ifnull(sum(total) FILTER (metric = 'detail'), 0)::BIGINT AS nb_detail
    FROM listings LEFT JOIN last_reports USING (reference) GROUP BY ALL"""


OUTCOMES_WITH_ATTRIBUTES_SQL = outcomes_sql(TRAINING_PERIOD)

LISTING_OUTCOMES_SQL = f"SELECT reference, date_snapshot, nb_ic, nb_listing, nb_detail FROM ({OUTCOMES_WITH_ATTRIBUTES_SQL})"

_FIRST_REFRESH_DATE = date(2024, 3, 31)


def refresh_listing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outcomes as of the end of March 2024, then incrementally merge in all later loads."""
    warehouse = Warehouse(spark, data_dir)
    path = scratch_path(spark, "outcomes")
    refresh_outcomes(warehouse, TRAINING_PERIOD, path, through=_FIRST_REFRESH_DATE)
    return refresh_outcomes(warehouse, TRAINING_PERIOD, path)


REFRESH_LISTING_OUTCOMES_SQL = f"""
SELECT later.*,
    CASE WHEN earlier.reference IS NULL THEN 'inserted'
         WHEN (earlier.nb_ic, earlier.nb_listing, earlier.nb_detail) = (later.nb_ic, later.nb_listing, later.nb_detail)
         THEN 'unchanged' ELSE 'updated' END AS outcome
FROM ({LISTING_OUTCOMES_SQL}) later
LEFT JOIN ({outcomes_sql(TRAINING_PERIOD, loads=Period(date.min, _FIRST_REFRESH_DATE))}) earlier
  ON earlier.reference = later.reference"""


def leads_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each new listing's leads after 7, 14, 30 and 45 days."""
    return lead_timing.leads_by_horizon(Warehouse(spark, data_dir), TRAINING_PERIOD)


LEADS_BY_HORIZON_SQL = " UNION ALL ".join(
    f"SELECT reference, {days} AS horizon_days, nb_ic AS leads FROM ({outcomes_sql(TRAINING_PERIOD, days)})"
    for days in (7, 14, 30, 45)
)


def leads_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads missed by summing only the counter series reported on a listing's last report date."""
    return lead_timing.leads_by_series(Warehouse(spark, data_dir), TRAINING_PERIOD)


LEADS_BY_SERIES_SQL = f"""
WITH outcomes AS ({LISTING_OUTCOMES_SQL}),
series AS (
    SELECT DISTINCT ON ({SERIES_SQL}) reference, nb_occurence_total AS total
    FROM outcomes JOIN ({_LEAD_COUNTERS_SQL}) counter ON classified_ref = reference
    WHERE counter.date_snapshot - outcomes.date_snapshot BETWEEN 0 AND 45 AND total IS NOT NULL
    ORDER BY counter.date_snapshot DESC, partition_date DESC, total DESC)
SELECT reference, nb_ic, count(total) AS n_series, ifnull(sum(total), 0)::BIGINT AS series_leads,
    series_leads - nb_ic AS missed_leads
FROM outcomes LEFT JOIN series USING (reference) GROUP BY reference, nb_ic"""


def daily_counter_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative event counters to daily increments that can be summed over any period."""
    return compute_daily_increments(Warehouse(spark, data_dir)["event_counters"])


def _increments_sql(counters_sql: str) -> str:
    return f"""
    SELECT *, running_total - lag(running_total, 1, 0) OVER (PARTITION BY {SERIES_SQL} ORDER BY event_date) AS increment
    FROM (
        SELECT DISTINCT ON ({SERIES_SQL}, date_snapshot)
            {SERIES_SQL}, date_snapshot AS event_date, nb_occurence_total AS running_total
        FROM ({counters_sql})
        WHERE classified_ref IS NOT NULL AND date_snapshot IS NOT NULL AND nb_occurence_total IS NOT NULL
        ORDER BY {LOAD_DAY_SQL} DESC, nb_occurence_total DESC)"""


DAILY_COUNTER_INCREMENTS_SQL = _increments_sql("FROM event_counters")


def first_lead_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier curve of time to first lead for new listings, by seller type."""
    return lead_timing.first_lead_curve(Warehouse(spark, data_dir), TRAINING_PERIOD)


FIRST_LEAD_CURVE_SQL = f"""
WITH waits AS (
    SELECT customer_type,
        (SELECT min(counter.date_snapshot) FROM ({_LEAD_COUNTERS_SQL}) counter
         WHERE classified_ref = listing.reference AND nb_occurence_total > 0
           AND counter.date_snapshot - listing.date_snapshot BETWEEN 0 AND 45) - date_snapshot AS lead_day,
        (SELECT max({LOAD_DAY_SQL}) FROM listing_snapshots seen
         WHERE seen.reference = listing.reference AND f_status_online) - date_snapshot AS last_day
    FROM ({OUTCOMES_WITH_ATTRIBUTES_SQL}) listing WHERE date_snapshot IS NOT NULL),
days AS (
    SELECT customer_type, day_no::INT AS day_no,
        count(*) FILTER (ifnull(lead_day, greatest(last_day, 0)) >= day_no) AS at_risk,
        count(*) FILTER (lead_day = day_no) AS first_leads
    FROM (SELECT *, unnest(range(46)) AS day_no FROM waits) GROUP BY ALL)
SELECT *, product(if(at_risk = 0, 1, 1 - first_leads / at_risk)) OVER (PARTITION BY customer_type ORDER BY day_no)
    AS share_without_lead
FROM days"""


def price_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every price change of an online listing with the leads in the week before and the week after."""
    return lead_timing.price_change_response(Warehouse(spark, data_dir))


PRICE_CHANGE_RESPONSE_SQL = f"""
WITH prices AS (
    SELECT DISTINCT reference, {LOAD_DAY_SQL} AS change_date, price AS new_price
    FROM listing_snapshots WHERE f_status_online AND price IS NOT NULL),
changes AS (
    SELECT *, lag(new_price) OVER (PARTITION BY reference ORDER BY change_date) AS old_price
    FROM prices QUALIFY old_price <> new_price)
SELECT reference, change_date, old_price, new_price,
    ifnull(sum(increment) FILTER (event_date - change_date BETWEEN -7 AND -1), 0)::BIGINT AS leads_before,
    ifnull(sum(increment) FILTER (event_date - change_date BETWEEN 0 AND 6), 0)::BIGINT AS leads_after
FROM changes LEFT JOIN ({_increments_sql(_LEAD_COUNTERS_SQL)}) ON classified_ref = reference GROUP BY ALL"""


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the funnel from impressions to detail views to leads, per model, per make and overall."""
    return lead_rates.engagement_funnel(Warehouse(spark, data_dir), TRAINING_PERIOD)


_CLEANED_OUTCOMES_SQL = cleaned_sql(OUTCOMES_WITH_ATTRIBUTES_SQL)

ENGAGEMENT_FUNNEL_SQL = f"""
SELECT CASE grouping(vehicle_make, vehicle_model) WHEN 0 THEN 'model' WHEN 1 THEN 'make' ELSE 'all' END AS level,
    vehicle_make, vehicle_model, {_LISTING_COUNTS_SQL},
    ifnull(sum(nb_listing), 0)::BIGINT AS impressions, ifnull(sum(nb_detail), 0)::BIGINT AS detail_views,
    ifnull(sum(nb_ic), 0)::BIGINT AS leads,
    detail_views / nullif(impressions, 0) AS view_rate, leads / nullif(detail_views, 0) AS lead_rate
FROM ({_CLEANED_OUTCOMES_SQL}) GROUP BY ROLLUP (vehicle_make, vehicle_model)"""


def lead_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead rates by postcode area, colour, motor type, vehicle age and warranty status."""
    return lead_rates.lead_rate_by_feature(Warehouse(spark, data_dir), TRAINING_PERIOD)


LEAD_RATE_BY_FEATURE_SQL = f"""
WITH cleaned AS MATERIALIZED (SELECT *, {DAY_DIFFERENCES_SQL} FROM ({_CLEANED_OUTCOMES_SQL})),
derived AS (
    SELECT nb_ic, zip_prefix, motor_type, color, floor(diff_circulation / 365)::BIGINT::VARCHAR AS age_years,
        CASE diff_warranty >= 0 WHEN true THEN 'yes' WHEN false THEN 'no' END AS under_warranty
    FROM cleaned LEFT JOIN ({paints_sql("FROM cleaned")}) USING (vehicle_external_color))
SELECT feature, feature_value, {_LISTING_COUNTS_SQL}, avg(nb_ic) AS mean_leads
FROM derived
UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (zip_prefix, motor_type, color, age_years, under_warranty))
GROUP BY ALL"""


def lead_rate_by_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead rate and lift for each vehicle equipment option."""
    return lead_rates.lead_rate_by_option(Warehouse(spark, data_dir), TRAINING_PERIOD)


LEAD_RATE_BY_OPTION_SQL = rf"""
WITH outcomes AS MATERIALIZED ({OUTCOMES_WITH_ATTRIBUTES_SQL}),
elements AS (
    SELECT vehicle_id, unnest(regexp_extract_all(options, '{QUOTED_STRING_PATTERN}')) AS quoted
    FROM ({OPTION_FLAGS_SQL}) WHERE has_options = 1),
as_json AS (
    SELECT vehicle_id,
        if(quoted LIKE '"%', quoted, '"' || replace(replace(quoted[2:-2], '\''', ''''), '"', '\"') || '"') AS element
    FROM elements),
named AS (SELECT DISTINCT vehicle_id, trim(lower(element ->> '$'), ' ') AS option_name FROM as_json)
SELECT option_name, {_LISTING_COUNTS_SQL}, avg(nb_ic) AS mean_leads,
    avg(nb_ic) / (SELECT nullif(avg(nb_ic), 0) FROM outcomes) AS lift
FROM outcomes JOIN named USING (vehicle_id) WHERE option_name <> '' GROUP BY option_name"""


def lead_rate_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the impressions and leads of new listings across subscription tiers."""
    return lead_rates.lead_rate_by_tier(Warehouse(spark, data_dir), TRAINING_PERIOD)


LEAD_RATE_BY_TIER_SQL = f"""
SELECT ccl_numero IS NOT NULL AS has_pack, niveau_pack, count(DISTINCT upper(owner_correlation_id)) AS n_sellers,
    {_LISTING_COUNTS_SQL}, avg(nb_listing) AS mean_impressions, avg(nb_ic) AS mean_leads, median(nb_ic) AS median_leads
FROM ({OUTCOMES_WITH_ATTRIBUTES_SQL})
LEFT JOIN (SELECT DISTINCT ccl_numero, niveau_pack FROM ({DEALER_TIER_SQL})) ON ccl_numero = upper(owner_correlation_id)
GROUP BY ALL"""


def lead_rate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of make, motor type and postcode area on leads."""
    return lead_rates.lead_rate_factors(Warehouse(spark, data_dir), TRAINING_PERIOD)


def approx_outcome_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the 45-day counts per vehicle category, as benchmarks for sellers."""
    return lead_rates.outcome_quantiles(Warehouse(spark, data_dir), TRAINING_PERIOD)
