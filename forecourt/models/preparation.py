"""Convert listing columns into feature vectors for tree models.

Categories are lowercased and target-encoded as their smoothed mean label, so the number of bins does not grow
with cardinality. The encodings are a table with one row per category, which is saved with the model and
joined to the input, so a scoring job cannot omit or alter them. No rows are dropped.

Plain target encoding leaks labels, so training uses *ordered* target statistics instead (Prokhorenkova
et al., 2018): examples are ordered by a hash, and each is encoded using only the examples before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType

from forecourt.functions.names import quoted_col
from forecourt.functions.text import lower_case
from forecourt.operators.joins import Lookup, left_join_lookups
from forecourt.sources.schemas import DOUBLE, TEXT
from forecourt.sources.scratch import materialise
from forecourt.sources.sizes import row_bytes

VECTOR = "_vector"
LABEL = "_label"
WEIGHT = "_weight"

# Schema of the target encoding table. ``feature`` is an index into the model's categorical features.
MEANS_SCHEMA = "feature int, category string, mean double"

# Lower than any real value, so a tree can split off missing values and use missingness as a signal.
_MISSING_SENTINEL = -1e30

# Smoothing strength: each category's mean is shrunk towards the global mean by this many pseudo-observations.
_PRIOR_WEIGHT = 20

# Number of steps in the ordered encoding. An example is encoded from the labels of all earlier steps.
_ENCODING_STEPS = 32

# Examples with identical features share a step in groups of this size, to avoid label leakage between duplicates.
_ROWS_PER_GROUP = 8

# Maximum copies of an example, and approximate maximum distinct labels, sorted in one window partition.
_CHUNK_SIZE = 4096

# Identifiers and outcomes leak the target: a model trained on them would look perfect but fail to generalise.
_EXCLUDED_FEATURES = frozenset(
    "example_id line_id reference vehicle_id owner_correlation_id "
    "nb_ic nb_listing nb_detail new_target has_lead segment target".split()
)


@dataclass(frozen=True)
class FeatureSet:
    """The categorical and numeric feature columns of a model.

    Marketplace identifier and outcome columns are rejected unless ``own_choice`` is set.
    """

    categories: tuple[str, ...]
    numbers: tuple[str, ...]
    own_choice: bool = False

    def __post_init__(self) -> None:
        if not self.columns:
            raise ValueError("A model needs at least one feature")
        if not self.own_choice and (
            leaky_cols := sorted(_EXCLUDED_FEATURES.intersection(self.columns))
        ):
            raise ValueError(
                f"Identifiers and outcomes cannot be features: {', '.join(leaky_cols)}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """All feature names, in vector order."""
        return self.categories + self.numbers

    @property
    def types(self) -> dict[str, DataType]:
        """The data type used to parse each feature from text."""
        return dict.fromkeys(self.categories, TEXT) | dict.fromkeys(
            self.numbers, DOUBLE
        )


# Listing features available in both the training data and the scoring input.
BASIC_FEATURES = FeatureSet(
    categories=("vehicle_make", "vehicle_model", "vehicle_energy", "customer_type"),
    numbers=(
        "price",
        "good_deal_rate",
        "vehicle_mileage",
        "vehicle_year",
        "vehicle_power_din",
        "pictures_data_count_valid",
    ),
)


@dataclass(frozen=True)
class Preprocessor:
    """A fitted encoder that converts ``features`` to numeric vectors.

    Attributes:
        prior: The global mean label, used as the fallback for unseen categories.
        means: The target encoding table, or ``None`` if no categorical lookup is needed.
        sizes: In-memory size of each feature's encodings, by feature name. Determines the join strategy.
    """

    features: FeatureSet
    prior: float
    means: DataFrame | None
    sizes: Mapping[str, int]

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add the feature vector, which has one element per feature."""
        return with_feature_vectors(df, {VECTOR: self})


def with_feature_vectors(
    df: DataFrame, preprocessors: Mapping[str, Preprocessor]
) -> DataFrame:
    """Add a vector column per preprocessor, named by its key. Shared categorical features are joined only once."""
    names = dict.fromkeys(
        name for prep in preprocessors.values() for name in prep.features.categories
    )
    join_keys = {name: f"_category_{index}" for index, name in enumerate(names)}

    def build_lookup(name: str) -> Lookup:
        encoders = {
            f"{join_keys[name]}{out_col}": prep
            for out_col, prep in preprocessors.items()
            if name in prep.sizes
        }
        tables = [
            prep.means.filter(
                col("feature") == prep.features.categories.index(name)
            ).select(
                col("category").alias(join_keys[name]), col("mean").alias(mean_col)
            )
            for mean_col, prep in encoders.items()
        ]
        lookup_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tables,
        )
        if len(tables) > 1:
            lookup_df = lookup_df.groupBy(join_keys[name]).agg(
                *(F.max(mean_col).alias(mean_col) for mean_col in encoders)
            )
        return Lookup(
            lookup_df,
            [join_keys[name]],
            size=sum(prep.sizes[name] for prep in encoders.values()),
        )

    def assemble_vector(out_col: str, prep: Preprocessor) -> Column:
        means = (
            coalesce(f"{join_keys[name]}{out_col}", lit(prep.prior))
            for name in prep.features.categories
        )
        return array_to_vector(
            array(*means, *map(_numeric_feature, prep.features.numbers))
        )

    joined_df = left_join_lookups(
        df.withColumns(
            {key: _categorical_feature(name) for name, key in join_keys.items()}
        ),
        *map(build_lookup, join_keys),
    )
    vectors = {
        out_col: assemble_vector(out_col, prep)
        for out_col, prep in preprocessors.items()
    }
    return joined_df.withColumns(vectors).drop(*joined_df.columns[len(df.columns) :])


def fit_preprocessor(
    examples: DataFrame, features: FeatureSet, prior: float, distinct_labels: int
) -> tuple[Preprocessor, DataFrame]:
    """Fit a preprocessor and return it with the encoded examples: a feature array, ``LABEL`` and ``WEIGHT``.

    The means come from running totals over each category's steps. Steps are pre-aggregated and are part of the
    join key, which avoids skew by spreading a hot category's examples across tasks.
    """
    category_cols = [f"_category_{index}" for index in range(len(features.categories))]
    numeric_cols = [f"_number_{index}" for index in range(len(features.numbers))]
    input_df = examples.select(
        *map(_categorical_feature, features.categories),
        *map(_numeric_feature, features.numbers),
        LABEL,
    )
    weighted_df = (
        input_df.toDF(*category_cols, *numeric_cols, LABEL)
        .groupBy(*category_cols, *numeric_cols, LABEL)
        .agg(count("*").alias(WEIGHT))
    )
    if not category_cols:
        return Preprocessor(features, prior, None, {}), weighted_df.select(
            array(*numeric_cols).alias(VECTOR), LABEL, WEIGHT
        )

    ordered_df = materialise(
        _assign_encoding_steps(
            weighted_df, [*category_cols, *numeric_cols], distinct_labels
        ),
        "ordered",
    )
    exploded_df = ordered_df.select(
        "_step",
        LABEL,
        WEIGHT,
        posexplode(array(*category_cols)).alias("feature", "category"),
    )
    step_stats = exploded_df.groupBy("feature", "category", "_step").agg(
        F.sum(col(LABEL) * col(WEIGHT)).alias("total"), F.sum(WEIGHT).alias("rows")
    )
    step_window = Window.partitionBy("feature", "category").orderBy("_step")

    def smoothed_mean(frame_end: int) -> Column:
        frame = step_window.rowsBetween(Window.unboundedPreceding, frame_end)
        label_sum, row_count = (
            zeroifnull(F.sum(name).over(frame)) for name in ("total", "rows")
        )
        return (label_sum + _PRIOR_WEIGHT * prior) / (row_count + _PRIOR_WEIGHT)

    stat_cols = {
        "before": smoothed_mean(-1),
        "mean": smoothed_mean(0),
        "is_last": lead("_step").over(step_window).isNull(),
    }
    step_stats = materialise(
        step_stats.withColumns(stat_cols).drop("total", "rows"), "means"
    )
    row_size = row_bytes(step_stats.schema)
    size_aggs = F.sum(row_size).alias("of_steps"), F.sum(
        when(col("is_last"), row_size)
    ).alias("of_means")
    sizes = sorted(
        step_stats.groupBy("feature")
        .agg(*size_aggs, count_if("is_last").alias("categories"))
        .collect()
    )

    def build_step_lookup(key: str, size: Row) -> Lookup:
        means = step_stats.filter(col("feature") == size.feature).select(
            "category", "_step", "before"
        )
        return Lookup(
            means.toDF(key, "_step", f"{key}_mean"), [key, "_step"], size=size.of_steps
        )

    # Skip single-category features, whose running means would only encode the step order.
    lookups = {
        key: build_step_lookup(key, size)
        for key, size in zip(category_cols, sizes)
        if size.categories > 1
    }
    encodings = array(
        *(f"{key}_mean" if key in lookups else lit(prior) for key in category_cols)
    )
    final_sizes = {
        name: size.of_means for name, size in zip(features.categories, sizes)
    }
    preprocessor = Preprocessor(
        features, prior, step_stats.filter(col("is_last")), final_sizes
    )

    # Each large lookup shuffles the examples, so pack the numeric features into one column. Category strings are
    # pruned once joined, so join the broadcast lookups first and then the rest from largest to smallest.
    packed_df = ordered_df.select(
        *category_cols,
        array(*numeric_cols).cast("array<double>").alias("_numbers"),
        "_step",
        LABEL,
        WEIGHT,
    )
    joined_df = left_join_lookups(
        packed_df,
        *sorted(
            lookups.values(), key=lambda lookup: (not lookup.is_small, -lookup.size)
        ),
    )
    return preprocessor, joined_df.select(
        concat(encodings, "_numbers").alias(VECTOR), LABEL, WEIGHT
    )


def _assign_encoding_steps(
    weighted_df: DataFrame, feature_cols: Sequence[str], distinct_labels: int
) -> DataFrame:
    """Assign each example a ``_step`` that is independent of its label and of the storage layout.

    The step is derived from a hash of the features. Examples with identical features are pseudo-randomly ordered
    within each chunk and distributed across the steps in batches.
    """
    num_copies = col(WEIGHT)
    chunk_index = col("_chunk")
    chunks = weighted_df.withColumn(
        "_chunk", explode(sequence(lit(0), floor((num_copies - 1) / _CHUNK_SIZE)))
    )
    group_cols = [*feature_cols, "_chunk", "_label_group"]
    chunks = chunks.withColumn(
        "_label_group", pmod(xxhash64(LABEL), lit(ceil(distinct_labels / _CHUNK_SIZE)))
    )
    copy_indices = sequence(
        chunk_index * _CHUNK_SIZE,
        least(num_copies, (chunk_index + 1) * _CHUNK_SIZE) - 1,
    )
    # Partition by a hash: Spark does not reuse partitioning on doubles and would reshuffle for each operation below.
    partitioned_df = chunks.withColumn("_group", xxhash64(*group_cols)).repartition(
        "_group"
    )
    exploded_df = partitioned_df.withColumn("_copy", explode(copy_indices))

    window = Window.partitionBy("_group", *group_cols).orderBy(
        xxhash64(*feature_cols, LABEL, "_copy"), LABEL, "_copy"
    )
    batch_index = floor((row_number().over(window) - 1) / _ROWS_PER_GROUP)
    row_count = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    step = floor(
        (batch_index * _ENCODING_STEPS + pmod("_group", lit(_ENCODING_STEPS)))
        / F.ceil(row_count / _ROWS_PER_GROUP)
    )
    grouped_by_step = exploded_df.withColumn("_step", step).groupBy(
        "_group", *group_cols, "_step", LABEL
    )
    return grouped_by_step.agg(count("*").alias(WEIGHT)).drop(
        "_group", "_chunk", "_label_group"
    )


def _categorical_feature(name: str) -> Column:
    """Lowercase a categorical column. Nulls and empty strings form one category, since CSV conflates them."""
    return coalesce(lower_case(quoted_col(name).cast("string")), lit(""))


def _numeric_feature(name: str) -> Column:
    value = quoted_col(name).cast("double")
    return when(F.abs(value) < -_MISSING_SENTINEL, value).otherwise(_MISSING_SENTINEL)
