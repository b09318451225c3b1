"""Reports on dealers' subscriptions, stock and costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.listing_tables import Subscriptions
from forecourt.queries.build import (
    BILLED_LINES_SQL,
    DEALER_SPEND_SQL,
    LISTING_COHORT_SQL,
    active_lines_sql,
    calendar_sql,
    daily_spend_sql,
)
from forecourt.queries.leads import OUTCOMES_WITH_ATTRIBUTES_SQL
from forecourt.queries.standard import TRAINING_PERIOD
from forecourt.reports import dealers
from forecourt.sources.warehouse import Warehouse


def dealer_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's ad slots, pack flag and contract value for every day with an active contract."""
    return Subscriptions.during(
        Warehouse(spark, data_dir), TRAINING_PERIOD
    ).daily_spend()


DEALER_DAILY_SPEND_SQL = daily_spend_sql(TRAINING_PERIOD)


def dealer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge contract lines into contiguous periods per dealer and tier to show upgrades, lapses and reactivations."""
    return Subscriptions.during(
        Warehouse(spark, data_dir), TRAINING_PERIOD
    ).tier_history()


DEALER_TIER_HISTORY_SQL = f"""
WITH calendar AS (SELECT *, row_number() OVER (ORDER BY date_snapshot) AS day_no FROM ({calendar_sql(TRAINING_PERIOD)})),
held AS (SELECT DISTINCT ccl_numero, niveau_pack, date_snapshot FROM ({active_lines_sql(TRAINING_PERIOD)}) WHERE is_pack),
runs AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY ccl_numero, niveau_pack ORDER BY day_no) AS run
    FROM held JOIN calendar USING (date_snapshot))
SELECT ccl_numero, niveau_pack, min(date_snapshot) AS first_day, max(date_snapshot) AS last_day, count(*) AS n_days,
    max(day_no) = (SELECT max(day_no) FROM calendar) AS is_current
FROM runs GROUP BY ccl_numero, niveau_pack, run"""


def listing_dealer_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing to its seller's subscription as of the listing's snapshot date."""
    return dealers.subscription_on_listing_day(
        Warehouse(spark, data_dir), TRAINING_PERIOD
    )


LISTING_DEALER_ON_DAY_SQL = f"""
SELECT reference, first_online_date, own.* EXCLUDE (ccl_numero, date_snapshot),
    own.nb_place_parking IS DISTINCT FROM opening.nb_place_parking
    OR own.selection_pack IS DISTINCT FROM opening.selection_pack
    OR own.total_price IS DISTINCT FROM opening.total_price
    OR own.total_price_hors_option IS DISTINCT FROM opening.total_price_hors_option AS differs_from_first_day
FROM (SELECT DISTINCT * FROM ({LISTING_COHORT_SQL})) listing
LEFT JOIN ({DEALER_DAILY_SPEND_SQL}) own
  ON own.ccl_numero = upper(owner_correlation_id) AND own.date_snapshot = listing.date_snapshot
LEFT JOIN ({DEALER_SPEND_SQL}) opening ON opening.ccl_numero = upper(owner_correlation_id)"""


def dealer_slot_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dealer's online stock with its purchased ad slots, per month."""
    return dealers.slot_usage(Warehouse(spark, data_dir), TRAINING_PERIOD)


DEALER_SLOT_USAGE_SQL = f"""
WITH days AS (
    SELECT ccl_numero, spend.date_snapshot, ifnull(nb_place_parking, 0) AS slots, count(DISTINCT reference) AS stock
    FROM ({DEALER_DAILY_SPEND_SQL}) spend LEFT JOIN listing_snapshots listed
      ON f_status_online AND upper(owner_correlation_id) = ccl_numero AND listed.date_snapshot = spend.date_snapshot
    GROUP BY ALL)
SELECT ccl_numero, date_trunc('month', date_snapshot)::DATE AS month_start, count(*) AS covered_days,
    sum(slots)::BIGINT AS slot_days, sum(stock)::BIGINT AS listing_days, max(stock) AS peak_listings,
    count(*) FILTER (stock > slots) AS days_over, if(sum(slots) > 0, sum(stock) / sum(slots), NULL) AS usage_rate
FROM days GROUP BY ALL"""


def dealer_cost_per_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dealer's cost per lead from its prorated spend and the leads on its new listings."""
    return dealers.cost_per_lead(Warehouse(spark, data_dir), TRAINING_PERIOD)


DEALER_COST_PER_LEAD_SQL = f"""
WITH lines AS (
    SELECT ccl_numero, (ifnull(commande_prix_total, 0)::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
        ends - starts + 1 AS days,
        least(ends, DATE '{TRAINING_PERIOD.end}') - greatest(starts, DATE '{TRAINING_PERIOD.start}') + 1 AS days_inside
    FROM ({BILLED_LINES_SQL}) WHERE days > 0 AND days_inside > 0),
costs AS (
    SELECT ccl_numero,
        (sum(sign(cents) * ((2 * abs(cents) * days_inside + days) // (2 * days)))::DECIMAL(30, 0) * 0.01)
            ::DECIMAL(28, 2) AS cost
    FROM lines GROUP BY ALL)
SELECT ccl_numero, cost, count(reference) AS n_listings, ifnull(sum(nb_ic), 0)::BIGINT AS leads,
    cost::DOUBLE / nullif(leads, 0) AS cost_per_lead
FROM costs LEFT JOIN ({OUTCOMES_WITH_ATTRIBUTES_SQL}) ON upper(owner_correlation_id) = ccl_numero
GROUP BY ccl_numero, cost"""


def seller_stock_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sellers into connected components by shared vehicles to identify dealer networks and shared stock."""
    return dealers.stock_groups(Warehouse(spark, data_dir))


SELLER_STOCK_GROUPS_SQL = """
WITH RECURSIVE stock AS (
    SELECT DISTINCT upper(owner_correlation_id) AS seller, vehicle_id FROM listing_snapshots WHERE seller IS NOT NULL),
reached AS (
    SELECT seller AS origin, seller FROM stock
    UNION
    SELECT origin, other.seller FROM reached JOIN stock USING (seller) JOIN stock other USING (vehicle_id)
    WHERE origin < other.seller),
groups AS (SELECT seller, min(origin) AS group_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT seller) AS n_sellers, count(DISTINCT vehicle_id) AS n_vehicles
    FROM groups JOIN stock USING (seller) GROUP BY ALL)
SELECT * FROM groups JOIN sizes USING (group_id)"""
