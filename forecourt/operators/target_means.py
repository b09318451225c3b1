"""Target encoding: represent each category by the mean target value of its listings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, trunc, when

from forecourt.operators.joins import Lookup, left_join_lookups

# Maps each encoded feature to its categorical source column.
ENCODINGS = {
    "vehicle_commercial_name_encoded": "vehicle_commercial_name",
    "vehicle_model_encoded": "vehicle_model",
    "vehicle_adj_encoded": "adjectives",
    "vehicle_motor_encoded": "motor_type",
    "vehicle_make_encoded": "vehicle_make",
}


def unpivot_categories(
    df: DataFrame, id_cols: Sequence[str], encodings: Mapping[str, str] = ENCODINGS
) -> DataFrame:
    """Unpivot to one row per input row and encoding, with ``id_cols``, ``encoded_column`` and ``category``."""
    category_cols = [
        col(source_col).alias(encoded_col)
        for encoded_col, source_col in encodings.items()
    ]
    return df.unpivot(list(id_cols), category_cols, "encoded_column", "category")


def fit_target_means(
    df: DataFrame, target_col: str, encodings: Mapping[str, str] = ENCODINGS
) -> DataFrame:
    """Compute the unsmoothed target mean of each non-null category for all encodings in one pass."""
    return (
        unpivot_categories(df, [target_col], encodings)
        .filter(col("category").isNotNull())
        .groupBy("encoded_column", "category")
        .agg(count("*").alias("n_rows"), avg(target_col).alias("target_mean"))
    )


def build_target_mean_lookups(
    means: DataFrame, encodings: Mapping[str, str] = ENCODINGS
) -> list[Lookup]:
    """Build one lookup per encoded column from the fitted ``means``."""

    def build_lookup(encoded_col: str, source_col: str) -> Lookup:
        column_means = means.filter(col("encoded_column") == encoded_col)
        return Lookup(
            column_means.select(
                col("category").alias(source_col), col("target_mean").alias(encoded_col)
            ),
            [source_col],
        )

    return [
        build_lookup(encoded_col, source_col)
        for encoded_col, source_col in encodings.items()
    ]


def with_target_means(
    df: DataFrame, means: DataFrame, encodings: Mapping[str, str] = ENCODINGS
) -> DataFrame:
    """Add the encoded columns from the fitted ``means``. Null and unseen categories are encoded as null."""
    return left_join_lookups(df, *build_target_mean_lookups(means, encodings))


def compute_lookup_coverage(df: DataFrame, means: DataFrame) -> DataFrame:
    """Count rows whose category is null or missing from the fitted ``means``, by publication week and encoding."""
    weekly_df = df.withColumn("week_start", trunc("first_online_date", "week"))
    category_counts = (
        unpivot_categories(weekly_df, ["week_start"])
        .groupBy("week_start", "encoded_column", "category")
        .count()
    )
    known_categories = means.select(
        "encoded_column", "category", lit(True).alias("known")
    )
    is_null = col("category").isNull()
    is_unseen = ~is_null & col("known").isNull()
    return (
        category_counts.join(known_categories, ["encoded_column", "category"], "left")
        .groupBy("week_start", "encoded_column")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("n_null"),
            F.sum(when(is_unseen, col("count")).otherwise(0)).alias("n_unseen"),
            count_if(is_unseen).alias("n_unseen_categories"),
        )
    )
