"""Trim index: a trim level's price relative to its vehicle model, used as a numeric feature for tree models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile, percentile_approx, when

from forecourt.functions.missing import all_not_null, nan_to_null
from forecourt.functions.prices import NEUTRAL_RATIO, price_ratio
from forecourt.operators.joins import Lookup, left_join_lookups, with_group_aggregates

TRIM_COLUMN = "vehicle_trim_level"
MODEL_GROUP = ["vehicle_make", "vehicle_model", "vehicle_commercial_name"]
TRIM_GROUP = [*MODEL_GROUP, TRIM_COLUMN]


def fit_trim_index(listings: DataFrame) -> DataFrame:
    """Compute each trim's exact median list price, its model's mean and their ratio, ``trim_level_normalized``.

    Listings are pre-aggregated by trim and price, so the median buffers one entry per distinct list price.
    That is bounded by the catalogue regardless of listing count. The model mean is computed over one row per trim.
    """
    list_price = nan_to_null(col("v_specs_price")).alias("list_price")
    price_counts = (
        _filter_known_models(listings)
        .groupBy(*TRIM_GROUP, list_price)
        .agg(count("*").alias("listings"))
    )
    trim_stats = price_counts.groupBy(*TRIM_GROUP).agg(
        percentile("list_price", 0.5, col("listings")).alias("trim_price"),
        F.sum(col("list_price") * col("listings")).alias("price_sum"),
        F.sum(when(col("list_price").isNotNull(), col("listings"))).alias("priced"),
    )
    model_window = Window.partitionBy(*MODEL_GROUP)
    model_price = F.sum("price_sum").over(model_window) / F.sum("priced").over(
        model_window
    )
    return trim_stats.select(
        *TRIM_GROUP,
        "trim_price",
        model_price.alias("comm_model_price"),
        price_ratio(col("trim_price"), model_price).alias("trim_level_normalized"),
    )


def with_trim_index(listings: DataFrame, trim_index: DataFrame | Lookup) -> DataFrame:
    """Join a fitted trim index (DataFrame or lookup). Unseen trims and unknown models get the neutral ratio."""
    joined_df = left_join_lookups(
        listings.fillna({TRIM_COLUMN: ""}),
        (
            trim_index
            if isinstance(trim_index, Lookup)
            else Lookup(trim_index, TRIM_GROUP)
        ),
    )
    return joined_df.fillna({"trim_level_normalized": NEUTRAL_RATIO})


def estimate_asking_index(
    listings: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate the trim index from asking prices, whose cardinality is too high for an exact median.

    ``trim_price`` comes from a mergeable quantile sketch whose size depends only on ``relative_error``,
    the allowed rank error. The counts and the model mean are exact.
    """
    trim_stats = (
        _filter_known_models(listings.filter(col("price") > 0))
        .groupBy(*TRIM_GROUP)
        .agg(
            count("*").alias("n_rows"),
            F.sum("price").alias("price_sum"),
            percentile_approx(
                col("price").cast("double"), 0.5, round(1 / relative_error)
            ).alias("trim_price"),
        )
    )
    price_stats = with_group_aggregates(
        trim_stats,
        MODEL_GROUP,
        model_sum=F.sum("price_sum"),
        model_rows=F.sum("n_rows"),
    )
    model_price = col("model_sum").cast("double") / col("model_rows")
    return price_stats.select(
        *TRIM_GROUP,
        "n_rows",
        model_price.alias("model_price"),
        "trim_price",
        price_ratio(col("trim_price"), model_price).alias("trim_index"),
    )


def _filter_known_models(listings: DataFrame) -> DataFrame:
    """Keep listings with all model columns populated. Null trims are grouped under an empty string."""
    return listings.filter(all_not_null(*MODEL_GROUP)).fillna({TRIM_COLUMN: ""})
