"""Load files of new listings and score them with saved models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.models.boosting import Model
from forecourt.models.cascade import Cascade, ModelSet, decide
from forecourt.session import run_concurrently
from forecourt.sources.csv_files import read_csv_columns
from forecourt.sources.schemas import SCORING_FIELDS, SCORING_LINES, TEXT, build_schema
from forecourt.sources.scoring_files import parse_lines
from forecourt.sources.scratch import materialise
from forecourt.sources.tables import Table


@dataclass(frozen=True)
class LoadedLines:
    """The output tables of a load: typed rows in ``listings`` and invalid lines in ``quarantine``."""

    listings: DataFrame
    quarantine: DataFrame

    def statuses(self) -> DataFrame:
        """Return the ID, status and parsed fields of every line. Fields are null for invalid lines."""
        valid_df = self.listings.select(
            "line_id", lit("ok").alias("status"), *SCORING_FIELDS.names
        )
        return valid_df.unionByName(
            self.quarantine.select("line_id", "status"), allowMissingColumns=True
        )


def load_lines(
    lines: DataFrame, output_dir: str, check_headers: bool = True
) -> LoadedLines:
    """Parse raw CSV lines once and write the ``listings`` and ``quarantine`` tables under ``output_dir``.

    With ``check_headers`` enabled, an entire file is quarantined if its header has the wrong field names or order.
    """
    spark = lines.sparkSession
    parsed_df = materialise(parse_lines(lines, check_headers), "parsed")
    is_valid = col("status") == "ok"
    tables = {
        "listings": parsed_df.filter(is_valid).select("line_id", *SCORING_FIELDS.names),
        "quarantine": parsed_df.filter(~is_valid).select(
            *SCORING_LINES.names, "status"
        ),
    }
    write_tasks = (
        partial(Table(spark, f"{output_dir}/{name}").replace, df)
        for name, df in tables.items()
    )
    return LoadedLines(*run_concurrently(spark, *write_tasks))


def score_csv(
    spark: SparkSession,
    path: str,
    model_path: str,
    passthrough_columns: Sequence[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Score CSV files with a saved model, returning ``passthrough_columns``, the features and ``prediction``.

    The model defines the feature columns and their types; passthrough columns that are not features are read
    as strings. Each file is parsed using its own header.
    """
    model = Model.load(spark, model_path)
    schema = build_schema(
        **dict.fromkeys(passthrough_columns, TEXT) | model.features.types
    )
    return model.score(read_csv_columns(spark, path, schema, multiline), "prediction")


def score_in_two_stages(listings: DataFrame, cascade: Cascade) -> DataFrame:
    """Return each listing's lead probability, the route selected by it and that route's prediction."""
    return cascade.score(listings).select(
        "line_id", "reference", "lead_probability", "route", "final_prediction"
    )


def classify_in_two_stages(listings: DataFrame, cascade: Cascade) -> DataFrame:
    """Score listings with second-stage classifiers; ``final_prediction`` is the selected classifier's 0/1 label."""
    scored_df = score_in_two_stages(listings, cascade).withColumnRenamed(
        "final_prediction", "target_probability"
    )
    return scored_df.withColumn("final_prediction", decide("target_probability"))


def score_with_regressor(listings: DataFrame, regressor: Model) -> DataFrame:
    """Predict each listing's lead count with a single regressor."""
    return regressor.score(listings, "predicted_leads").select(
        "line_id", "reference", "predicted_leads"
    )


def score_with_keys(
    listings: DataFrame, classifiers: ModelSet, model_keys: Sequence[int]
) -> DataFrame:
    """Score listings with the classifier for each model key, returning one row per listing and key."""
    scored_dfs = (
        classifiers.score(listings, model_key, "target_probability").select(
            "line_id",
            lit(model_key).alias("model_key"),
            "reference",
            "target_probability",
            decide("target_probability").alias("predicted_target"),
        )
        for model_key in model_keys
    )
    return reduce(DataFrame.unionByName, scored_dfs)
