"""Population stability index (PSI) for measuring feature drift between two datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    spark_partition_id,
    struct,
    when,
)

from forecourt.functions.missing import nan_to_null, null_to_zero
from forecourt.operators.joins import Lookup, left_join_lookups
from forecourt.sources.scratch import materialise

_DATASETS = ("train", "score")

# Added to every bin count in both datasets to keep the logarithm finite for empty bins.
_SMOOTHING_COUNT = 0.5


def compute_stability_indexes(
    training_df: DataFrame,
    scoring_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    num_quantiles: int = 10,
) -> DataFrame:
    """Return the ``stability_index``, non-empty bin count and per-dataset row and missing counts by ``feature``.

    ``numeric_cols`` are binned at exact training quantiles, with boundary values assigned to the lower bin.
    ``categorical_cols`` get one bin per value. Null and NaN share a separate bin. The PSI is null if either
    dataset is empty. As a rule of thumb, drift is negligible below 0.1 and calls for retraining above 0.25.
    """
    counts = _value_counts(training_df, scoring_df, numeric_cols, categorical_cols)
    bins = (
        _with_quantile_bin(counts, num_quantiles)
        .groupBy("feature", "category", "quantile")
        .agg(*_dataset_sums())
    )

    # Bin proportions are linear in the counts, so the PSI can be computed from sums in a single aggregation.
    log_ratio = log(
        (col("score") + _SMOOTHING_COUNT) / (col("train") + _SMOOTHING_COUNT)
    )

    def mean_log_ratio(dataset: str) -> Column:
        return F.sum((col(dataset) + _SMOOTHING_COUNT) * log_ratio) / F.sum(
            col(dataset) + _SMOOTHING_COUNT
        )

    is_missing = col("category").isNull() & col("quantile").isNull()
    has_both_datasets = (F.sum("train") > 0) & (F.sum("score") > 0)
    psi = greatest(mean_log_ratio("score") - mean_log_ratio("train"), lit(0.0))
    feature_stats = bins.groupBy("feature").agg(
        *(F.sum(dataset).alias(f"n_{dataset}") for dataset in _DATASETS),
        *(
            F.sum(when(is_missing, col(dataset))).alias(f"{dataset}_missing")
            for dataset in _DATASETS
        ),
        count("*").alias("n_bins"),
        when(has_both_datasets, psi).alias("stability_index"),
    )
    features = training_df.sparkSession.range(1).select(
        explode(lit([*numeric_cols, *categorical_cols])).alias("feature")
    )
    return features.join(feature_stats, "feature", "left").fillna(
        0, feature_stats.columns[1:-1]
    )


def _value_counts(
    training_df: DataFrame,
    scoring_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Materialise each dataset's row counts per feature value, range-partitioned with ``block`` as the partition ID."""

    def build_feature_struct(name: str, number: Column, category: Column) -> Column:
        value_cols = nan_to_null(number.cast("double")).alias("number"), category.cast(
            "string"
        ).alias("category")
        return struct(lit(name).alias("feature"), *value_cols)

    structs = [
        build_feature_struct(name, col(name), lit(None)) for name in numeric_cols
    ]
    structs += [
        build_feature_struct(name, lit(None), col(name)) for name in categorical_cols
    ]
    unpivoted_dfs = (
        df.select(
            inline(array(*structs)),
            *(lit(int(dataset == source)).alias(dataset) for dataset in _DATASETS),
        )
        for source, df in zip(_DATASETS, (training_df, scoring_df))
    )
    group_keys = ["feature", "number", "category"]
    counts = DataFrame.union(*unpivoted_dfs).groupBy(*group_keys).agg(*_dataset_sums())
    return materialise(
        counts.repartitionByRange(*group_keys).withColumn(
            "block", spark_partition_id()
        ),
        "values",
    )


def _with_quantile_bin(counts: DataFrame, num_quantiles: int) -> DataFrame:
    """Assign each numeric value a quantile bin based on the number of training rows with a smaller value.

    Cumulative counts are computed per partition and offset by the totals of preceding partitions,
    so no single task sorts all values of a feature.
    """
    train_count = when(col("number").isNotNull(), col("train"))
    feature_window = Window.partitionBy("feature")
    block_totals = counts.groupBy("feature", "block").agg(
        null_to_zero(F.sum(train_count)).alias("rows")
    )
    offsets = block_totals.select(
        "feature",
        "block",
        (F.sum("rows").over(feature_window.orderBy("block")) - col("rows")).alias(
            "earlier"
        ),
        F.sum("rows").over(feature_window).alias("total"),
    )
    block_window = (
        Window.partitionBy("feature", "block")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    count_below = col("earlier") + F.sum(train_count).over(block_window) - train_count
    ranked_df = left_join_lookups(
        counts, Lookup(offsets, ["feature", "block"])
    ).withColumn("scaled", count_below * num_quantiles)
    bin_index = least(expr("scaled DIV greatest(total, 1)"), lit(num_quantiles - 1))
    return ranked_df.withColumn("quantile", when(col("number").isNotNull(), bin_index))


def _dataset_sums() -> list[Column]:
    return [F.sum(dataset).alias(dataset) for dataset in _DATASETS]
