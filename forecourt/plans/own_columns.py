"""Train models on user-selected label and feature columns from a CSV."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, lit, when

from forecourt.functions.missing import nan_to_null
from forecourt.functions.names import quoted_col
from forecourt.functions.parsing import is_full_match
from forecourt.models.boosting import Boosting, Model
from forecourt.models.cascade import ModelSet
from forecourt.models.preparation import FeatureSet
from forecourt.operators.events import LEAD
from forecourt.plans.training import EarlyStopping, Trainer, fit_and_save
from forecourt.sources.csv_files import headers, read_csv_columns
from forecourt.sources.schemas import DATE, DOUBLE, TEXT, build_schema
from forecourt.sources.scratch import materialise

# Matches numeric literals. Leading zeros are rejected because they indicate a code, such as a postcode.
_NUMBER_PATTERN = r"[-+]?(?:(?:0|[1-9][0-9]*)(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?i:nan|[-+]?inf(?:inity)?)"


@dataclass(frozen=True)
class ColumnSelection:
    """The CSV columns to use for training.

    Attributes:
        label: A numeric or boolean column. Classifiers treat non-zero values as the positive class.
            Rows with a missing label are dropped.
        features: Defaults to all columns of the first file except the label and the ``excluded`` columns.
        categories: Features to treat as categorical even if they look numeric. Other features are inferred
            as categorical if they contain any non-numeric value, including booleans.
    """

    label: str
    features: Sequence[str] | None = None
    excluded: Sequence[str] = ()
    categories: Sequence[str] = ()


def train_from_csv(
    spark: SparkSession,
    path: str,
    selection: ColumnSelection,
    classify: bool,
    model_path: str,
    boosting: Boosting = Boosting(),
    multiline: bool = True,
    early_stopping: EarlyStopping | None = None,
) -> Model:
    """Train a classifier or regressor and save it with its feature names, types and preprocessing.

    The ``early_stopping`` date column is used as a feature only if explicitly selected.
    """
    examples, features = _read_selected_columns(
        spark, path, selection, classify, multiline, early_stopping
    )
    fit_and_save(
        examples,
        features,
        selection.label,
        classify,
        model_path,
        boosting,
        early_stopping,
    )
    return Model.load(spark, model_path)


def train_segments_from_csv(
    spark: SparkSession,
    path: str,
    selection: ColumnSelection,
    classify: bool,
    model_paths: Mapping[int, str],
    boosting: Boosting = Boosting(),
    multiline: bool = True,
    early_stopping: EarlyStopping | None = None,
) -> ModelSet:
    """Train and save separate models for listings with and without leads, segmented by ``nb_ic``.

    Missing ``nb_ic`` values default to 0. The column is used as a feature only if explicitly selected.
    """
    examples, features = _read_selected_columns(
        spark, path, selection, classify, multiline, early_stopping, [LEAD.outcome]
    )
    labelled_df = examples.withColumn("_chosen_label", quoted_col(selection.label))
    trainer = Trainer(labelled_df, boosting, features, stopping=early_stopping)
    return (trainer.segment_classifiers if classify else trainer.segment_regressors)(
        model_paths, "_chosen_label"
    )


def _read_selected_columns(
    spark: SparkSession,
    path: str,
    selection: ColumnSelection,
    classify: bool,
    multiline: bool,
    early_stopping: EarlyStopping | None,
    count_cols: Sequence[str] = (),
) -> tuple[DataFrame, FeatureSet]:
    """Read and cast the label, features, ``count_cols`` and early stopping date, parsing the files only once."""
    feature_cols, date_fields = selection.features, (
        {early_stopping.date_column: DATE} if early_stopping else {}
    )
    if feature_cols is None:
        feature_cols = [
            name
            for name in next(iter(headers(spark, path)), ())
            if name not in (selection.label, *count_cols, *date_fields)
        ]
    feature_cols = [
        name for name in dict.fromkeys(feature_cols) if name not in selection.excluded
    ]
    schema = build_schema(
        **dict.fromkeys([*feature_cols, selection.label, *count_cols], TEXT)
        | date_fields
    )
    filled_counts = {name: coalesce(name, lit("0")) for name in count_cols}
    raw_df = materialise(
        read_csv_columns(spark, path, schema, multiline).withColumns(filled_counts),
        "examples",
    )

    cols_to_infer = [name for name in feature_cols if name not in selection.categories]
    non_numeric_flags = raw_df.select(
        *(
            bool_or(~is_full_match(quoted_col(name), _NUMBER_PATTERN))
            for name in cols_to_infer
        )
    ).first()
    has_non_numeric = dict(zip(cols_to_infer, non_numeric_flags or ()))
    categorical_cols = tuple(
        name
        for name in feature_cols
        if name in selection.categories or has_non_numeric[name]
    )
    features = FeatureSet(
        categorical_cols,
        tuple(name for name in feature_cols if name not in categorical_cols),
        own_choice=True,
    )

    label = _parse_label(quoted_col(selection.label))
    numeric_casts = {
        name: quoted_col(name).cast(DOUBLE) for name in (*features.numbers, *count_cols)
    }
    return (
        raw_df.withColumns(
            numeric_casts
            | {selection.label: (label != 0).cast("int") if classify else label}
        ),
        features,
    )


def _parse_label(raw_label: Column) -> Column:
    """Parse a numeric or boolean label as a double.

    Numeric strings skip the boolean cast because each failed cast incurs the cost of an exception.
    """
    boolean_value = when(
        ~raw_label.rlike("[0-9]"), raw_label.try_cast("boolean").cast(DOUBLE)
    )
    return nan_to_null(coalesce(boolean_value, raw_label.cast(DOUBLE)))
