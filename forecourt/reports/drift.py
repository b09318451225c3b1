"""Feature drift between training and scoring data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from forecourt.config import Period
from forecourt.models.preparation import BASIC_FEATURES
from forecourt.operators.events import LEAD
from forecourt.operators.stability import compute_stability_indexes
from forecourt.operators.target_means import ENCODINGS
from forecourt.operators.trim_index import TRIM_COLUMN
from forecourt.plans.features import FeatureParts
from forecourt.session import run_concurrently
from forecourt.sources.scratch import scratch_path, workspace
from forecourt.sources.warehouse import Warehouse

MONITORED_NUMERIC_FEATURES = (
    *BASIC_FEATURES.numbers,
    TRIM_COLUMN,
    "diff_warranty",
    "diff_circulation",
    *ENCODINGS,
)
MONITORED_CATEGORICAL_FEATURES = ("customer_type", "has_options")


def feature_drift(
    warehouse: Warehouse, training_period: Period, scoring_period: Period
) -> DataFrame:
    """Compute the population stability index of each model feature between the training and scoring periods."""
    spark = warehouse.spark
    with workspace(spark) as materialise_result:
        training_parts, scoring_parts = run_concurrently(
            spark,
            partial(FeatureParts.during, warehouse, training_period, [LEAD]),
            partial(FeatureParts.during, warehouse, scoring_period),
        )
        fitted_lookups = training_parts.fit(scratch_path(spark, "lookups"))
        feature_dfs = run_concurrently(
            spark,
            partial(training_parts.features, fitted_lookups),
            partial(scoring_parts.features, fitted_lookups),
        )
        return materialise_result(
            compute_stability_indexes(
                *feature_dfs, MONITORED_NUMERIC_FEATURES, MONITORED_CATEGORICAL_FEATURES
            ),
            "drift",
        )
