"""Build model features from listing tables. Lookups fitted on training data are saved and reused for scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from forecourt.config import Period
from forecourt.functions.missing import null_to_zero
from forecourt.functions.prices import NEUTRAL_RATIO
from forecourt.operators.catalogue import VERSION_KEY_COLUMNS, get_latest_versions
from forecourt.operators.events import LEAD, METRICS, Metric
from forecourt.operators.joins import Lookup, left_join_lookups
from forecourt.operators.listing_table import DEALER_KEY, ListingParts
from forecourt.operators.paints import PAINT_COLUMN, parse_paint_names
from forecourt.operators.row_features import (
    lowercase_text,
    with_day_differences,
    with_option_flag,
    with_text_codes,
)
from forecourt.operators.target_means import (
    ENCODINGS,
    fit_target_means,
    build_target_mean_lookups,
    with_target_means,
)
from forecourt.operators.trim_index import TRIM_COLUMN, TRIM_GROUP, fit_trim_index
from forecourt.plans.listing_tables import prepare_table_parts
from forecourt.session import run_concurrently
from forecourt.sources.csv_files import read_csv, write_csv
from forecourt.sources.schemas import LISTING
from forecourt.sources.scratch import materialise, workspace
from forecourt.sources.versions import VersionLog
from forecourt.sources.warehouse import Warehouse

_REGISTRATION_DATE_COLUMN = "vehicle_first_circulation_date"

# Snapshot columns required for the features: the cohort columns plus the first registration date.
FEATURE_INPUTS = [*LISTING.names, _REGISTRATION_DATE_COLUMN]

# Snapshot columns required to build only the listing table and its categorical features.
_CATEGORY_INPUTS = [
    "reference",
    "date_snapshot",
    "first_online_date",
    "vehicle_id",
    "owner_correlation_id",
    "vehicle_make",
    "vehicle_model",
    "vehicle_commercial_name",
    "vehicle_motorization",
    "zip_code",
    PAINT_COLUMN,
]

TARGET = "new_target"

# The catalogue join is case-sensitive, so it uses copies of the join keys that are not lowercased.
_RAW_COLUMN_ALIASES = {name: f"_written_{name}" for name in VERSION_KEY_COLUMNS}

# Columns appended after the listing table columns, in export order.
_DERIVED_COLUMNS = [
    *(
        _REGISTRATION_DATE_COLUMN,
        "v_specs_price",
        "zip_prefix",
        "motor_type",
        "color",
        "adjectives",
    ),
    *("has_options", "diff_warranty", "diff_circulation", *ENCODINGS),
]


@dataclass(frozen=True)
class FittedLookups:
    """The trim index and target means fitted on one training set."""

    trim_index: DataFrame
    target_means: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedLookups:
        """Load the current version of the lookups from ``path``."""
        version = VersionLog(spark, path).current()
        folder = f"{path}/{version['folders'][0]}"
        return cls(
            **{
                name: spark.read.schema(ddl).parquet(f"{folder}/{name}")
                for name, ddl in version["schemas"].items()
            }
        )

    def save(self, path: str) -> None:
        """Atomically replace both lookups at ``path`` so that scoring never mixes versions."""
        version_log = VersionLog(self.trim_index.sparkSession, path)
        folder = version_log.new_folder()
        tables = vars(self)
        write_tasks = (
            partial(df.write.parquet, f"{path}/{folder}/{name}")
            for name, df in tables.items()
        )
        run_concurrently(version_log.spark, *write_tasks)
        version_log.commit(
            [folder], schemas={name: df.schema.toDDL() for name, df in tables.items()}
        )


@dataclass(frozen=True)
class FeatureParts:
    """The listings and lookups needed to build features, before they are joined.

    Fitting joins only the columns it needs. The wide rows are read once, by :meth:`features`, which
    joins all lookups in one pass.
    """

    listings: DataFrame
    paints: Lookup
    lookups: Sequence[Lookup]

    @classmethod
    def of(cls, listing_parts: ListingParts, warehouse: Warehouse) -> FeatureParts:
        """Add paint and list price lookups to ``listing_parts``, whose rows should already be materialised."""
        raw_listings = listing_parts.rows.withColumns(
            {alias: col(name) for name, alias in _RAW_COLUMN_ALIASES.items()}
        )
        listings = with_text_codes(
            lowercase_text(
                raw_listings, ["reference", DEALER_KEY, *_RAW_COLUMN_ALIASES.values()]
            )
        )
        prices = (
            get_latest_versions(warehouse["catalogue"])
            .drop("v_version_id")
            .withColumnsRenamed(_RAW_COLUMN_ALIASES)
        )
        lookups = (
            lookup.measured
            for lookup in (
                *listing_parts.lookups,
                Lookup(prices, list(_RAW_COLUMN_ALIASES.values())),
            )
        )
        paints, *lookups = run_concurrently(
            warehouse.spark, partial(_build_paint_lookup, listings, warehouse), *lookups
        )
        return cls(listings.fillna({TRIM_COLUMN: ""}), paints, lookups)

    @classmethod
    def during(
        cls, warehouse: Warehouse, period: Period, metrics: Sequence[Metric] = ()
    ) -> FeatureParts:
        """Build the feature inputs for a period's new listings, including outcomes for ``metrics``."""
        return cls.of(
            prepare_table_parts(warehouse, period, FEATURE_INPUTS, metrics), warehouse
        )

    def fit(self, path: str) -> FittedLookups:
        """Fit the lookups, save them to ``path`` and return them reloaded. Requires the ``nb_ic`` column."""
        required_cols = dict.fromkeys(
            [*TRIM_GROUP, "v_specs_price", *ENCODINGS.values(), TARGET]
        )
        training_df = materialise(
            with_target(
                left_join_lookups(self.listings, *self.lookups, self.paints)
            ).select(*required_cols),
            "categories",
        )
        FittedLookups(
            fit_trim_index(training_df), fit_target_means(training_df, TARGET)
        ).save(path)
        return FittedLookups.load(training_df.sparkSession, path)

    def features(self, fitted_lookups: FittedLookups) -> DataFrame:
        """Return the listing table with lowercased text, derived columns and the trim name replaced by its index."""
        # Adjectives come from the paint lookup, so target-encode them there before joining it to the listings.
        paint_encodings = {
            encoded_col: source_col
            for encoded_col, source_col in ENCODINGS.items()
            if source_col in self.paints.table.columns
        }
        listing_encodings = {
            encoded_col: source_col
            for encoded_col, source_col in ENCODINGS.items()
            if encoded_col not in paint_encodings
        }
        joined_df = left_join_lookups(
            self.listings,
            *self.lookups,
            Lookup(
                with_target_means(
                    self.paints.table, fitted_lookups.target_means, paint_encodings
                ),
                [PAINT_COLUMN],
            ),
            Lookup(
                fitted_lookups.trim_index.select(*TRIM_GROUP, "trim_level_normalized"),
                TRIM_GROUP,
            ),
            *build_target_mean_lookups(fitted_lookups.target_means, listing_encodings),
        )
        df = with_day_differences(
            with_option_flag(lowercase_text(joined_df, keep=self.listings.columns))
        )
        df = df.withColumn(
            TRIM_COLUMN, coalesce("trim_level_normalized", lit(NEUTRAL_RATIO))
        )
        excluded_cols = {
            DEALER_KEY,
            "trim_level_normalized",
            *_RAW_COLUMN_ALIASES.values(),
            *_DERIVED_COLUMNS,
        }
        return df.select(
            *(name for name in df.columns if name not in excluded_cols),
            *_DERIVED_COLUMNS,
        )


def with_target(df: DataFrame) -> DataFrame:
    """Add the lead count as the label, defaulting to 0 for listings without lead events."""
    return df.withColumn(TARGET, null_to_zero("nb_ic"))


def fit_lookups(
    warehouse: Warehouse, period: Period, lookups_path: str
) -> FittedLookups:
    """Fit lookups on the period's training rows and save them to ``lookups_path`` without building features."""
    with workspace(warehouse.spark):
        return FeatureParts.during(warehouse, period, [LEAD]).fit(lookups_path)


def prepare_training_features(
    warehouse: Warehouse, period: Period, export_path: str, lookups_path: str
) -> DataFrame:
    """Fit and save a period's lookups, export its labelled features to CSV and return the reloaded export."""
    with workspace(warehouse.spark):
        parts = FeatureParts.during(warehouse, period, METRICS)
        return _export_and_reload(
            with_target(parts.features(parts.fit(lookups_path))), export_path
        )


def prepare_scoring_features(
    warehouse: Warehouse, period: Period, export_path: str, lookups_path: str
) -> DataFrame:
    """Build a period's features using saved lookups, export them to CSV and return the reloaded export."""
    fitted_lookups = FittedLookups.load(warehouse.spark, lookups_path)
    with workspace(warehouse.spark):
        return _export_and_reload(
            FeatureParts.during(warehouse, period).features(fitted_lookups), export_path
        )


def compute_target_means(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compute only the target means, skipping the catalogue, unused listing columns and non-lead counters."""
    return fit_target_means(
        with_target(_build_category_features(warehouse, period, [LEAD])), TARGET
    )


def scoring_categories(warehouse: Warehouse, period: Period) -> DataFrame:
    """Build only the categorical features for the rows to score."""
    return _build_category_features(warehouse, period, [])


def _build_category_features(
    warehouse: Warehouse, period: Period, metrics: Sequence[Metric]
) -> DataFrame:
    listing_parts = prepare_table_parts(warehouse, period, _CATEGORY_INPUTS, metrics)
    listings = with_text_codes(
        lowercase_text(listing_parts.rows, ["reference", DEALER_KEY])
    )
    return left_join_lookups(
        listings, *listing_parts.lookups, _build_paint_lookup(listings, warehouse)
    )


def _build_paint_lookup(listings: DataFrame, warehouse: Warehouse) -> Lookup:
    return Lookup(
        parse_paint_names(listings, warehouse["word_tags"]).drop("detected_lang"),
        [PAINT_COLUMN],
    ).measured()


def _export_and_reload(features: DataFrame, export_path: str) -> DataFrame:
    return read_csv(
        features.sparkSession,
        write_csv(features, export_path),
        features.schema,
        keep_empty=True,
    )
