"""Queries for list prices, fitted lookup tables and the complete feature tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.config import Period
from forecourt.operators.catalogue import VERSION_KEY_COLUMNS, with_list_price
from forecourt.operators.cohort import (
    PUBLICATION_KEY,
    filter_new_listings,
    get_publications,
)
from forecourt.operators.joins import Lookup
from forecourt.operators.target_means import ENCODINGS, compute_lookup_coverage
from forecourt.operators.trim_index import (
    TRIM_COLUMN,
    TRIM_GROUP,
    fit_trim_index,
    with_trim_index,
)
from forecourt.plans import features
from forecourt.queries.build import (
    LISTING_COHORT_SQL,
    TECHNICAL_DETAILS,
    TRAINING_ROWS_SQL,
    listing_table_sql,
)
from forecourt.queries.standard import (
    SCORING_PERIOD,
    TRAINING_PERIOD,
    list_sql,
    write_and_reload,
)
from forecourt.queries.text import (
    DAY_DIFFERENCES_SQL,
    HAS_OPTIONS_SQL,
    NORMAL_OPTIONS_SQL,
    cleaned_sql,
    paints_sql,
)
from forecourt.reports import drift
from forecourt.session import run_concurrently
from forecourt.sources.scratch import ensure_materialised, scratch_path
from forecourt.sources.warehouse import Warehouse

# Columns included in the feature table exports but dropped from the query results.
EXPORT_ONLY_COLUMNS = (
    *TECHNICAL_DETAILS,
    "initial_price",
    "vehicle_first_hand",
    "autoviza_display",
    "vehicle_internal_color",
    "manufacturer_warranty_duration",
    "vehicle_brut_quotation",
    "vehicle_refined_quotation",
    "vehicle_average_mileage",
    "vehicle_pollution_norm",
    "vehicle_crit_air",
    "vehicle_owners",
    "pictures_data_count",
    "mileage_badge_value",
    "good_deal_badge_value",
    "network_warranty_duration",
)


def catalogue_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the catalogue version and list price of each new listing."""
    return _get_priced_publications(Warehouse(spark, data_dir)).select(
        *PUBLICATION_KEY, "v_version_id", "v_specs_price"
    )


def _get_priced_publications(warehouse: Warehouse) -> DataFrame:
    listings = get_publications(
        filter_new_listings(warehouse["listing_snapshots"], TRAINING_PERIOD),
        [*VERSION_KEY_COLUMNS, TRIM_COLUMN],
    )
    return with_list_price(listings, warehouse["catalogue"])


LIST_PRICE_SQL = "if(isnan(v_specs_price), NULL, v_specs_price) AS v_specs_price"

VERSION_JOIN_CONDITION_SQL = """
r_make = vehicle_make AND r_model = vehicle_model AND r_commercial_model = vehicle_commercial_name
AND v_label = vehicle_version"""


def _priced_sql(listings_sql: str) -> str:
    return f"""
    SELECT listing.*, v_version_id, {LIST_PRICE_SQL}
    FROM ({listings_sql}) listing LEFT JOIN (
        SELECT DISTINCT ON (r_make, r_model, r_commercial_model, v_label) * FROM catalogue
        ORDER BY year DESC, month DESC, day DESC, v_version_id DESC) ON {VERSION_JOIN_CONDITION_SQL}"""


_PRICED_PUBLICATIONS_SQL = _priced_sql(f"SELECT DISTINCT * FROM ({LISTING_COHORT_SQL})")

CATALOGUE_LIST_PRICE_SQL = f"SELECT reference, first_online_date, v_version_id, v_specs_price FROM ({_PRICED_PUBLICATIONS_SQL})"


def trim_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the trim price index (trim median list price / model mean), then join it to each listing."""
    listings = ensure_materialised(
        _get_priced_publications(Warehouse(spark, data_dir)), "priced"
    )
    trim_lookup = Lookup(fit_trim_index(listings), TRIM_GROUP).stored_by(
        lambda df: write_and_reload(df, "trim_index")
    )
    enriched_df = with_trim_index(listings, trim_lookup)
    return enriched_df.select(
        *PUBLICATION_KEY, "trim_price", "comm_model_price", "trim_level_normalized"
    )


def _trim_indexed_sql(rows: str, training_table: str) -> str:
    model_key_sql = "vehicle_make, vehicle_model, vehicle_commercial_name"
    return f"""
    SELECT * EXCLUDE (trim_name), ifnull(trim_price / (comm_model_price + 0.000001), 1.0) AS trim_level_normalized
    FROM (SELECT *, ifnull(vehicle_trim_level, '') AS trim_name FROM {rows})
    LEFT JOIN (SELECT {model_key_sql}, avg(v_specs_price) AS comm_model_price FROM {training_table} GROUP BY ALL) USING ({model_key_sql})
    LEFT JOIN (
        SELECT {model_key_sql}, ifnull(vehicle_trim_level, '') AS trim_name, median(v_specs_price) AS trim_price
        FROM {training_table} GROUP BY ALL) USING ({model_key_sql}, trim_name)"""


TRIM_PRICE_INDEX_SQL = f"""
WITH priced AS ({_PRICED_PUBLICATIONS_SQL})
SELECT reference, first_online_date, trim_price, comm_model_price, trim_level_normalized
FROM ({_trim_indexed_sql("priced", "priced")})"""


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the mean lead count per commercial name, model, paint adjective, motor type and make."""
    return write_and_reload(
        features.compute_target_means(Warehouse(spark, data_dir), TRAINING_PERIOD),
        "target_means",
    )


def _derived_sql(listings_sql: str) -> str:
    cleaned_listings_sql = cleaned_sql(
        _priced_sql(listings_sql), ("options", "ccl_type_de_bien", "niveau_pack")
    )
    return f"""
    WITH cleaned AS MATERIALIZED ({cleaned_listings_sql})
    SELECT * EXCLUDE (v_version_id) REPLACE ({NORMAL_OPTIONS_SQL}), {HAS_OPTIONS_SQL}, {DAY_DIFFERENCES_SQL}
    FROM cleaned LEFT JOIN ({paints_sql("FROM cleaned")}) USING (vehicle_external_color)"""


_LABELLED_SQL = (
    f"SELECT *, ifnull(nb_ic, 0) AS new_target FROM ({_derived_sql(TRAINING_ROWS_SQL)})"
)


def _unpivot_sql(rows: str) -> str:
    return " UNION ALL ".join(
        f"SELECT *, '{encoded_column}' AS encoded_column, {category_column} AS category FROM {rows}"
        for encoded_column, category_column in ENCODINGS.items()
    )


TARGET_ENCODE_SQL = f"""
WITH labelled AS MATERIALIZED ({_LABELLED_SQL})
SELECT encoded_column, category, count(*) AS n_rows, avg(new_target) AS target_mean
FROM ({_unpivot_sql("labelled")}) WHERE category IS NOT NULL GROUP BY ALL"""


def scoring_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scoring rows per week whose categories have no saved target encoding, as a signal to retrain."""
    get_categories = partial(
        features.scoring_categories, Warehouse(spark, data_dir), SCORING_PERIOD
    )
    return compute_lookup_coverage(
        *run_concurrently(
            spark, get_categories, partial(target_encode, spark, data_dir)
        )
    )


SCORING_LOOKUP_COVERAGE_SQL = f"""
WITH unscored AS MATERIALIZED ({_derived_sql(listing_table_sql(SCORING_PERIOD))})
SELECT date_trunc('week', first_online_date)::DATE AS week_start, encoded_column, count(*) AS n_rows,
    count(*) - count(category) AS n_null,
    count(category) FILTER (target_mean IS NULL) AS n_unseen,
    count(DISTINCT category) FILTER (target_mean IS NULL) AS n_unseen_categories
FROM ({_unpivot_sql("unscored")}) LEFT JOIN ({TARGET_ENCODE_SQL}) USING (encoded_column, category) GROUP BY ALL"""


def prepare_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive model features from the training table, export them as CSV and save the fitted lookups."""
    export_path = scratch_path(spark, "training_features")
    lookups_dir = scratch_path(spark, "lookups")
    return features.prepare_training_features(
        Warehouse(spark, data_dir), TRAINING_PERIOD, export_path, lookups_dir
    ).drop(*EXPORT_ONLY_COLUMNS)


def prepare_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive and export model features for the scoring data, using lookups fitted on the training data."""
    warehouse = Warehouse(spark, data_dir)
    export_path = scratch_path(spark, "scoring_features")
    lookups_dir = scratch_path(spark, "lookups")
    features.fit_lookups(warehouse, TRAINING_PERIOD, lookups_dir)
    return features.prepare_scoring_features(
        warehouse, SCORING_PERIOD, export_path, lookups_dir
    ).drop(*EXPORT_ONLY_COLUMNS)


def _features_sql(period: Period) -> str:
    source_sql = (
        "FROM labelled"
        if period == TRAINING_PERIOD
        else _derived_sql(listing_table_sql(period))
    )
    encoding_joins_sql = " ".join(
        f"LEFT JOIN (SELECT {category_column}, avg(new_target) AS {encoded_column} FROM labelled GROUP BY ALL) USING ({category_column})"
        for encoded_column, category_column in ENCODINGS.items()
    )
    return f"""
    WITH labelled AS MATERIALIZED ({_LABELLED_SQL}), derived AS ({source_sql})
    SELECT * EXCLUDE ({", ".join(EXPORT_ONLY_COLUMNS)}, trim_price, comm_model_price, trim_level_normalized)
        REPLACE (trim_level_normalized AS vehicle_trim_level)
    FROM ({_trim_indexed_sql("derived", "labelled")}) {encoding_joins_sql}"""


TRAINING_FEATURES_SQL = _features_sql(TRAINING_PERIOD)
SCORING_FEATURES_SQL = _features_sql(SCORING_PERIOD)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and scoring data with the population stability index."""
    return drift.feature_drift(
        Warehouse(spark, data_dir), TRAINING_PERIOD, SCORING_PERIOD
    )


_DRIFT_NUMBERS = """
price good_deal_rate vehicle_mileage vehicle_year vehicle_power_din pictures_data_count_valid vehicle_trim_level
diff_warranty diff_circulation vehicle_commercial_name_encoded vehicle_model_encoded vehicle_adj_encoded
vehicle_motor_encoded vehicle_make_encoded""".split()
_DRIFT_VALUES = [
    (name, f"if(isnan({name}), NULL, {name}::DOUBLE)", "NULL")
    for name in _DRIFT_NUMBERS
]
_DRIFT_VALUES += [
    (name, "NULL", f"{name}::VARCHAR") for name in ("customer_type", "has_options")
]
_DRIFT_ENTRIES_SQL = " UNION ALL ".join(
    f"SELECT is_training, '{name}' AS feature, {numeric_expr} AS number, {category_expr} AS category FROM sides"
    for name, numeric_expr, category_expr in _DRIFT_VALUES
)

FEATURE_DRIFT_SQL = f"""
WITH sides AS MATERIALIZED (
    SELECT true AS is_training, * FROM ({TRAINING_FEATURES_SQL})
    UNION ALL BY NAME SELECT false AS is_training, * FROM ({SCORING_FEATURES_SQL})),
entries AS ({_DRIFT_ENTRIES_SQL}),
deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list_sort(list(number)) AS sorted FROM entries WHERE is_training AND number IS NOT NULL
          GROUP BY ALL)),
bins AS (
    SELECT feature, category, if(number IS NULL, NULL, ifnull(len([cut FOR cut IN cuts IF cut < number]), 0)) AS bin,
        count(*) FILTER (is_training) AS trained, count(*) FILTER (NOT is_training) AS scored
    FROM entries LEFT JOIN deciles USING (feature) GROUP BY 1, 2, 3),
shares AS (
    SELECT *, category IS NULL AND bin IS NULL AS is_missing,
        (trained + 0.5::DOUBLE) / sum(trained + 0.5::DOUBLE) OVER (PARTITION BY feature) AS t,
        (scored + 0.5::DOUBLE) / sum(scored + 0.5::DOUBLE) OVER (PARTITION BY feature) AS s
    FROM bins)
SELECT feature, ifnull(sum(trained), 0)::BIGINT AS n_train, ifnull(sum(scored), 0)::BIGINT AS n_score,
    ifnull(sum(trained) FILTER (is_missing), 0)::BIGINT AS train_missing,
    ifnull(sum(scored) FILTER (is_missing), 0)::BIGINT AS score_missing, count(trained) AS n_bins,
    if(n_train > 0 AND n_score > 0, sum((s - t) * ln(s / t)), NULL) AS stability_index
FROM (SELECT unnest({list_sql(name for name, _, _ in _DRIFT_VALUES)}) AS feature) LEFT JOIN shares USING (feature)
GROUP BY feature"""
