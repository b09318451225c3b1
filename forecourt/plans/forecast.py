"""Resumable end-to-end job that builds and publishes lead forecasts from the raw sources."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.config import Period
from forecourt.models.boosting import Boosting
from forecourt.models.cascade import Cascade
from forecourt.models.preparation import BASIC_FEATURES, FeatureSet
from forecourt.operators.events import METRICS, Metric
from forecourt.operators.keyed import get_max_row_per_key
from forecourt.operators.listing_table import ListingParts
from forecourt.operators.target_means import ENCODINGS
from forecourt.operators.trim_index import TRIM_COLUMN
from forecourt.plans.features import FEATURE_INPUTS, FeatureParts, FittedLookups
from forecourt.plans.listing_tables import prepare_table_parts
from forecourt.plans.publishing import get_prediction_store
from forecourt.plans.runs import Run
from forecourt.plans.training import Trainer, cascade_paths
from forecourt.session import run_concurrently
from forecourt.sources.csv_files import read_csv_columns
from forecourt.sources.schemas import BIGINT, DATE, DOUBLE, TEXT, build_schema
from forecourt.sources.scratch import workspace
from forecourt.sources.warehouse import Warehouse

FORECAST_FEATURES = FeatureSet(
    categories=("customer_type", "vehicle_energy", "niveau_pack"),
    numbers=(
        *BASIC_FEATURES.numbers,
        TRIM_COLUMN,
        "diff_warranty",
        "diff_circulation",
        "has_options",
        *ENCODINGS,
    ),
)


def forecast_leads(
    warehouse: Warehouse,
    training_period: Period,
    scoring_period: Period,
    output_dir: str,
    boosting: Boosting = Boosting(),
    resume: bool = True,
) -> DataFrame:
    """Train on one period's listings, score another's, and return the keyed table of forecasts.

    Writes ``training_table``, ``inference_table``, ``lookups``, ``examples``, the three models and
    ``predictions`` to ``output_dir``. Rerunning an interrupted job with the same arguments reuses completed outputs.
    """
    spark = warehouse.spark
    run = Run(
        spark,
        output_dir,
        (warehouse, training_period, scoring_period, boosting),
        resume,
    )
    lookups_path = f"{output_dir}/lookups"

    def prepare_feature_parts(
        table_name: str, period: Period, metrics: Sequence[Metric]
    ) -> FeatureParts:
        listings = run.table(
            table_name,
            lambda: prepare_table_parts(
                warehouse, period, FEATURE_INPUTS, metrics
            ).joined(),
        )
        return FeatureParts.of(ListingParts(listings), warehouse)

    def build_examples() -> DataFrame:
        parts = prepare_feature_parts("training_table", training_period, METRICS)
        return parts.features(parts.fit(lookups_path)).select(
            *FORECAST_FEATURES.columns, "nb_ic"
        )

    def train() -> Cascade:
        examples = run.table("examples", build_examples)
        return Trainer(examples, boosting, FORECAST_FEATURES, run).cascade(
            *cascade_paths(output_dir)
        )

    with workspace(spark):
        cascade, scoring_parts = run_concurrently(
            spark,
            train,
            partial(prepare_feature_parts, "inference_table", scoring_period, ()),
        )
        features = scoring_parts.features(FittedLookups.load(spark, lookups_path))
        forecasts = publish_forecasts(features, cascade, f"{output_dir}/predictions")
    run.finish()
    return forecasts


def publish_forecasts(
    features: DataFrame, cascade: Cascade, store_path: str
) -> DataFrame:
    """Score prepared feature rows, upsert one forecast per listing and return the keyed table.

    A listing with multiple option records or tiers has multiple rows; only its highest forecast is published.
    """
    scored_df = cascade.score(features.select("reference", *cascade.columns))
    forecasts = scored_df.select(
        "reference", "lead_probability", "route", "final_prediction"
    )
    store = get_prediction_store(features.sparkSession, store_path)
    store.upsert(
        get_max_row_per_key(
            forecasts, store.keys, ["final_prediction", "lead_probability"]
        ),
        check_keys=False,
    )
    return store.read()


def read_exported_features(
    spark: SparkSession, path: str, include_label: bool, include_date: bool = False
) -> DataFrame:
    """Read the model inputs from a CSV feature export, optionally including the label and snapshot date."""
    text_fields = dict.fromkeys(("reference", *FORECAST_FEATURES.categories), TEXT)
    optional_fields = ({"nb_ic": BIGINT} if include_label else {}) | (
        {"date_snapshot": DATE} if include_date else {}
    )
    return read_csv_columns(
        spark,
        path,
        build_schema(
            **text_fields,
            **dict.fromkeys(FORECAST_FEATURES.numbers, DOUBLE),
            **optional_fields,
        ),
    )
