"""Queries that build the training and inference tables and their intermediate stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.config import Marketplace, Period
from forecourt.operators.cohort import filter_new_listings, preview
from forecourt.operators.dealers import (
    CANCELLED_REASONS,
    PACK_FAMILIES,
    PAY_PER_AD_FAMILY,
    TIER_LABELS,
)
from forecourt.plans import listing_tables, stages
from forecourt.queries.standard import (
    LOAD_DAY_SQL,
    SCORING_PERIOD,
    TRAINING_PERIOD,
    list_sql,
    loaded_during_sql,
)
from forecourt.sources.scratch import scratch_path
from forecourt.sources.warehouse import Warehouse

# Technical detail columns written to the training and inference tables but dropped from the query results.
TECHNICAL_DETAILS = (
    "vehicle_co2",
    "pictures_data_count_valid_photosphere",
    "vehicle_doors",
    "vehicle_rated_horse_power",
    "vehicle_cubic",
    "vehicle_trunk_volume",
    "pictures_data_count_valid360_exterieur",
    "vehicle_length",
    "vehicle_height",
    "vehicle_weight",
    "vehicle_seats",
    "vehicle_reliability_index",
)


def _build_training_stage(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    return stages.build_stage(
        Warehouse(spark, data_dir), TRAINING_PERIOD, stage, scratch_path(spark, stage)
    )


def listing_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's snapshot from the day after publication, if it was online that day."""
    return _build_training_stage(spark, data_dir, "listing_cohort")


def cohort_sql(period: Period | None) -> str:
    """Return SQL for the cohort in ``period`` (all dates if ``None``), including the first registration date."""
    return f"""
    SELECT * EXCLUDE (f_status_online, year, month, day) FROM listing_snapshots
    WHERE f_status_online AND {LOAD_DAY_SQL} = first_online_date + 1
      AND {loaded_during_sql(period) if period else "true"}"""


LISTING_COHORT_SQL = f"SELECT * EXCLUDE (vehicle_first_circulation_date) FROM ({cohort_sql(TRAINING_PERIOD)})"


def preview_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten cohort rows, ordered by snapshot date and listing, to spot-check a build."""
    return preview(
        filter_new_listings(
            Warehouse(spark, data_dir)["listing_snapshots"], TRAINING_PERIOD
        )
    )


PREVIEW_COHORT_SQL = f"""
SELECT (row_number() OVER (ORDER BY date_snapshot NULLS LAST, reference, first_online_date))::INT AS row_no, *
FROM ({LISTING_COHORT_SQL}) QUALIFY row_no <= 10"""


def catalogue_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a staging copy of the vehicle catalogue, including list prices and validity dates."""
    return _build_training_stage(spark, data_dir, "catalogue_extract")


CATALOGUE_EXTRACT_SQL = "SELECT * FROM catalogue"


def vehicle_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated option records for all vehicles."""
    return _build_training_stage(spark, data_dir, "vehicle_options")


VEHICLE_OPTIONS_SQL = "SELECT DISTINCT * FROM vehicles"


def impression_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid event counters for search result impressions."""
    return _build_training_stage(spark, data_dir, "impression_events")


def detail_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid event counters for detail-page views."""
    return _build_training_stage(spark, data_dir, "detail_events")


def lead_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid event counters for leads (phone and email clicks)."""
    return _build_training_stage(spark, data_dir, "lead_events")


CLASSIFIED_COUNTERS_SQL = f"""
SELECT *, {LOAD_DAY_SQL} AS partition_date,
    CASE WHEN event_type IN ('PHONE_CLICKED', 'EDIT_MAIL_CLICKED') THEN 'lead'
         WHEN event_type = 'CLASSIFIED_DISPLAYED' AND event_page = 'LISTING' THEN 'impression'
         WHEN event_type = 'CLASSIFIED_DISPLAYED' AND event_page = 'DETAIL' THEN 'detail'
         ELSE 'other' END AS metric,
    completion_quality IS NULL OR completion_quality IN ('-1', '0') AS is_sound,
    event_source IN ('partner:showcase', 'partner:web', 'partner:mobile') AS from_partner
FROM event_counters"""

VALID_COUNTERS_SQL = f"SELECT * FROM ({CLASSIFIED_COUNTERS_SQL}) WHERE metric <> 'other' AND is_sound AND NOT from_partner"


def _events_sql(metric: str) -> str:
    return f"""
    SELECT classified_ref, date_snapshot AS event_date, nb_occurence_total FROM ({VALID_COUNTERS_SQL})
    WHERE metric = '{metric}' AND {loaded_during_sql(TRAINING_PERIOD)}"""


IMPRESSION_EVENTS_SQL = _events_sql("impression")
DETAIL_EVENTS_SQL = _events_sql("detail")
LEAD_EVENTS_SQL = _events_sql("lead")


def impressions_45d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each new listing's search impression count for its first 45 days."""
    return _build_training_stage(spark, data_dir, "impressions_45d")


def detail_views_45d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each new listing's detail-page view count for its first 45 days."""
    return _build_training_stage(spark, data_dir, "detail_views_45d")


def leads_45d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each new listing's lead count for its first 45 days."""
    return _build_training_stage(spark, data_dir, "leads_45d")


def _totals_sql(events_sql: str, total: str) -> str:
    return f"""
    SELECT reference, arg_max_null(day_total, event_date)::BIGINT AS {total}
    FROM (
        SELECT reference, event_date, sum(nb_occurence_total) AS day_total
        FROM ({LISTING_COHORT_SQL}) JOIN ({events_sql})
          ON classified_ref = reference AND event_date - date_snapshot BETWEEN 0 AND 45
        GROUP BY ALL)
    GROUP BY ALL"""


IMPRESSIONS_45D_SQL = _totals_sql(IMPRESSION_EVENTS_SQL, "total_listing")
DETAIL_VIEWS_45D_SQL = _totals_sql(DETAIL_EVENTS_SQL, "total_detail")
LEADS_45D_SQL = _totals_sql(LEAD_EVENTS_SQL, "total_ic")


def dealer_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dealer's subscription tiers as of its first day with an active pack."""
    return _build_training_stage(spark, data_dir, "dealer_tier")


def dealer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dealer's ad slots, pack flag and spend as of its first billed day."""
    return _build_training_stage(spark, data_dir, "dealer_spend")


_TIER_CASES_SQL = " ".join(
    f"WHEN product_label IN {list_sql(labels)} THEN '{tier}'"
    for tier, labels in TIER_LABELS.items()
)

BILLED_LINES_SQL = f"""
SELECT *, commande_date_de_debut AS starts, commande_date_de_fin AS ends, product_famille_de_produit AS family,
    family IN {list_sql(PACK_FAMILIES)} AS is_pack, family = '{PAY_PER_AD_FAMILY}' AS is_per_ad,
    if(ccl_type_de_bien = 'MOTO', 'Pack MOTO', ifnull(produit_type_vitrine, produit_nom)) AS product_label,
    CASE {_TIER_CASES_SQL} ELSE product_label END AS niveau_pack
FROM contracts JOIN products USING (pk_produit_id)
WHERE commande_site_label = '{Marketplace.site_label}'
  AND ifnull(commande_motif_de_fermeture, '') NOT IN {list_sql(CANCELLED_REASONS)}
  AND (is_pack OR is_per_ad OR family IN {list_sql(Marketplace.add_on_families)})"""


def calendar_sql(period: Period) -> str:
    """Return SQL for the distinct snapshot dates of a period."""
    return f"""
    SELECT DISTINCT date_snapshot FROM listing_snapshots
    WHERE f_status_online AND date_snapshot IS NOT NULL AND {loaded_during_sql(period)}"""


def active_lines_sql(period: Period) -> str:
    """Return SQL that expands each billed contract line to one row per active calendar day."""
    return f"""
    SELECT * FROM ({BILLED_LINES_SQL}) JOIN ({calendar_sql(period)}) ON date_snapshot BETWEEN starts AND ends"""


def daily_spend_sql(period: Period) -> str:
    """Return SQL for each dealer's ad slots, pack flag and spend per billed calendar day."""
    return f"""
    SELECT ccl_numero, date_snapshot,
        ifnull(max(commande_volume_forfait) FILTER (commande_volume_forfait > 0),
               sum(if(is_per_ad, commande_quantity, 0)))::BIGINT AS nb_place_parking,
        bool_or(is_pack)::INT AS selection_pack,
        sum(commande_prix_total)::DECIMAL(28, 2) AS total_price,
        (sum(commande_prix_total) FILTER (is_pack OR is_per_ad))::DECIMAL(28, 2) AS total_price_hors_option
    FROM ({active_lines_sql(period)}) GROUP BY ALL"""


def _first_day_sql(dealer_days_sql: str) -> str:
    return f"""
    SELECT * FROM ({dealer_days_sql}) QUALIFY date_snapshot = min(date_snapshot) OVER (PARTITION BY ccl_numero)"""


def _tiers_sql(period: Period) -> str:
    return _first_day_sql(f"""
    SELECT DISTINCT ccl_numero, date_snapshot, ccl_type_de_bien, niveau_pack
    FROM ({active_lines_sql(period)}) WHERE is_pack""")


DEALER_TIER_SQL = _tiers_sql(TRAINING_PERIOD)
DEALER_SPEND_SQL = _first_day_sql(daily_spend_sql(TRAINING_PERIOD))


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table: new listings with their options, 45-day outcomes and seller subscription."""
    output_path = scratch_path(spark, "training_table")
    return listing_tables.build_training_table(
        Warehouse(spark, data_dir), TRAINING_PERIOD, output_path
    ).drop(*TECHNICAL_DETAILS)


def build_inference_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inference table: new listings with their options and seller subscription, but no outcomes."""
    output_path = scratch_path(spark, "inference_table")
    return listing_tables.build_inference_table(
        Warehouse(spark, data_dir), SCORING_PERIOD, output_path
    ).drop(*TECHNICAL_DETAILS)


def listing_table_sql(period: Period) -> str:
    """Return SQL that joins a period's cohort to its vehicle options and subscriptions."""
    return f"""
    SELECT listing.*, equipment.* EXCLUDE (vehicle_id), tier.* EXCLUDE (ccl_numero, date_snapshot),
        spend.* EXCLUDE (ccl_numero, date_snapshot)
    FROM ({cohort_sql(period)}) listing
    LEFT JOIN ({VEHICLE_OPTIONS_SQL}) equipment USING (vehicle_id)
    LEFT JOIN ({_tiers_sql(period)}) tier ON tier.ccl_numero = upper(owner_correlation_id)
    LEFT JOIN ({_first_day_sql(daily_spend_sql(period))}) spend ON spend.ccl_numero = upper(owner_correlation_id)"""


TRAINING_ROWS_SQL = f"""
SELECT listing.*, total_ic AS nb_ic, total_listing AS nb_listing, total_detail AS nb_detail
FROM ({listing_table_sql(TRAINING_PERIOD)}) listing
LEFT JOIN ({LEADS_45D_SQL}) USING (reference)
LEFT JOIN ({IMPRESSIONS_45D_SQL}) USING (reference)
LEFT JOIN ({DETAIL_VIEWS_45D_SQL}) USING (reference)"""

_EXCLUDED_COLUMNS_SQL = ", ".join(
    [*TECHNICAL_DETAILS, "vehicle_first_circulation_date"]
)
TRAINING_TABLE_SQL = (
    f"SELECT * EXCLUDE ({_EXCLUDED_COLUMNS_SQL}) FROM ({TRAINING_ROWS_SQL})"
)
INFERENCE_TABLE_SQL = f"SELECT * EXCLUDE ({_EXCLUDED_COLUMNS_SQL}) FROM ({listing_table_sql(SCORING_PERIOD)})"


def build_training_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the twelve training stages, stopping and resuming after the sixth, and return their sizes."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = scratch_path(spark, "stages")
    stages.build_stages(warehouse, TRAINING_PERIOD, output_dir, through=6)
    return stages.get_stage_sizes(
        stages.build_stages(warehouse, TRAINING_PERIOD, output_dir)
    )


TRAINING_STAGES_SQL = " UNION ALL ".join(
    f"SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS row_count, {column_count} AS column_count FROM ({sql})"
    for stage_no, stage, column_count, sql in (
        (1, "listing_cohort", 54, LISTING_COHORT_SQL),
        (2, "catalogue_extract", 11, CATALOGUE_EXTRACT_SQL),
        (3, "vehicle_options", 4, VEHICLE_OPTIONS_SQL),
        (4, "impression_events", 3, IMPRESSION_EVENTS_SQL),
        (5, "detail_events", 3, DETAIL_EVENTS_SQL),
        (6, "lead_events", 3, LEAD_EVENTS_SQL),
        (7, "dealer_tier", 4, DEALER_TIER_SQL),
        (8, "dealer_spend", 6, DEALER_SPEND_SQL),
        (9, "impressions_45d", 2, IMPRESSIONS_45D_SQL),
        (10, "detail_views_45d", 2, DETAIL_VIEWS_45D_SQL),
        (11, "leads_45d", 2, LEADS_45D_SQL),
        (12, "build_training_table", 66, TRAINING_ROWS_SQL),
    )
)
