"""Source data quality checks and audits of the training build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import validation
from forecourt.queries.build import (
    CLASSIFIED_COUNTERS_SQL,
    DEALER_TIER_SQL,
    LISTING_COHORT_SQL,
    VEHICLE_OPTIONS_SQL,
    listing_table_sql,
)
from forecourt.queries.leads import outcomes_sql
from forecourt.queries.standard import LOAD_DAY_SQL, TRAINING_PERIOD, loaded_during_sql
from forecourt.reports import audits
from forecourt.sources.scratch import scratch_path
from forecourt.sources.warehouse import Warehouse


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the six source tables before a build and count the rows that fail data quality checks."""
    return validation.validate_sources(
        Warehouse(spark, data_dir), scratch_path(spark, "source_checks")
    )


VALIDATE_SOURCES_SQL = f"""
SELECT 'snapshot_repeat' AS check_name, count(*) AS rows_checked,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listing_snapshots)) AS rows_failed FROM listing_snapshots
UNION ALL SELECT 'snapshot_date_mismatch', count(*),
    count(*) FILTER (date_snapshot IS DISTINCT FROM {LOAD_DAY_SQL}) FROM listing_snapshots
UNION ALL SELECT 'snapshot_unknown_vehicle', count(*),
    count(*) FILTER ((vehicle_id IN (SELECT vehicle_id FROM vehicles)) IS NOT TRUE) FROM listing_snapshots
UNION ALL SELECT 'counter_late', count(*), count(*) FILTER (date_snapshot < {LOAD_DAY_SQL}) FROM event_counters
UNION ALL SELECT 'counter_orphan', count(*),
    count(*) FILTER ((classified_ref IN (SELECT reference FROM listing_snapshots)) IS NOT TRUE) FROM event_counters
UNION ALL SELECT 'vehicle_conflict', count(*),
    count(*) FILTER (vehicle_id IN (SELECT vehicle_id FROM ({VEHICLE_OPTIONS_SQL}) GROUP BY ALL HAVING count(*) > 1))
    FROM vehicles
UNION ALL SELECT 'contract_bad_period', count(*),
    count(*) FILTER ((commande_date_de_debut <= commande_date_de_fin) IS NOT TRUE) FROM contracts
UNION ALL SELECT 'contract_unknown_product', count(*),
    count(*) FILTER ((pk_produit_id IN (SELECT pk_produit_id FROM products)) IS NOT TRUE) FROM contracts
UNION ALL SELECT 'catalogue_no_price', count(*),
    count(*) FILTER (v_specs_price IS NULL OR isnan(v_specs_price) OR v_specs_price <= 0) FROM catalogue"""


def event_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count counter rows by the training build filter that drops them, or as falling within an outcome window."""
    return audits.event_filter_audit(Warehouse(spark, data_dir), TRAINING_PERIOD)


EVENT_FILTER_AUDIT_SQL = f"""
WITH cohort AS ({LISTING_COHORT_SQL}),
fates AS (
    SELECT metric,
        CASE WHEN NOT {loaded_during_sql(TRAINING_PERIOD)} THEN 'out_of_range'
             WHEN metric = 'other' THEN 'other_event'
             WHEN NOT is_sound THEN 'bad_quality'
             WHEN event_source IS NULL THEN 'null_source'
             WHEN from_partner THEN 'excluded_source'
             WHEN NOT EXISTS (FROM cohort WHERE reference = classified_ref) THEN 'not_in_cohort'
             WHEN NOT EXISTS (
                 FROM cohort
                 WHERE reference = classified_ref AND counter.date_snapshot - cohort.date_snapshot BETWEEN 0 AND 45)
             THEN 'outside_window' ELSE 'in_window' END AS fate
    FROM ({CLASSIFIED_COUNTERS_SQL}) counter)
SELECT metric, fate, count(*) AS n_rows FROM fates GROUP BY ALL"""


def training_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that fan out to multiple training rows and identify the input responsible."""
    return audits.fanout_audit(Warehouse(spark, data_dir), TRAINING_PERIOD)


TRAINING_FANOUT_AUDIT_SQL = f"""
WITH matches AS (
    SELECT reference,
        (SELECT count(*) FROM ({VEHICLE_OPTIONS_SQL}) WHERE vehicle_id = listing.vehicle_id) AS option_rows,
        (SELECT count(*) FROM ({DEALER_TIER_SQL}) WHERE ccl_numero = upper(listing.owner_correlation_id)) AS tier_rows
    FROM ({LISTING_COHORT_SQL}) listing),
built AS (SELECT reference, count(*) AS training_rows FROM ({listing_table_sql(TRAINING_PERIOD)}) GROUP BY ALL)
SELECT reference, count(*) AS cohort_rows, max(option_rows) AS max_option_rows, max(tier_rows) AS max_tier_rows,
    training_rows
FROM matches JOIN built USING (reference) WHERE training_rows > 1 GROUP BY ALL"""


def label_truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per week, the leads missing from training labels because counters are truncated at the period end."""
    return audits.label_truncation_audit(Warehouse(spark, data_dir), TRAINING_PERIOD)


LABEL_TRUNCATION_AUDIT_SQL = f"""
SELECT date_trunc('week', whole.first_online_date)::DATE AS week_start, count(*) AS n_listings,
    count(*) FILTER (cut.nb_ic <> whole.nb_ic) AS n_changed,
    count(*) FILTER ((cut.nb_ic = 0) <> (whole.nb_ic = 0)) AS n_flipped,
    sum(cut.nb_ic)::BIGINT AS labelled_leads, sum(whole.nb_ic)::BIGINT AS full_leads
FROM ({outcomes_sql(TRAINING_PERIOD)}) whole JOIN ({outcomes_sql(TRAINING_PERIOD, loads=TRAINING_PERIOD)}) cut USING (reference)
GROUP BY ALL"""


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: listings and dealers that account for a disproportionate share of source rows."""
    return audits.flooding_keys(Warehouse(spark, data_dir))


HOT_KEYS_SQL = """
SELECT key_column, key_value, count(*) AS n_rows, (sum(n_rows) OVER (PARTITION BY key_column))::BIGINT AS total_rows
FROM (
    SELECT 'classified_ref' AS key_column, classified_ref AS key_value FROM event_counters
    UNION ALL SELECT 'owner_correlation_id', owner_correlation_id FROM listing_snapshots
    UNION ALL SELECT 'ccl_numero', ccl_numero FROM contracts)
WHERE key_value IS NOT NULL GROUP BY key_column, key_value QUALIFY 100 * n_rows >= total_rows"""
