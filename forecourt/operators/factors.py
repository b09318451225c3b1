"""A multiplicative count model, fitted by the method of marginal totals (iterative proportional fitting)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide

from forecourt.functions.missing import null_to_zero
from forecourt.operators.joins import Lookup, left_join_lookups
from forecourt.sources.scratch import materialise, workspace


def fit_factors(
    df: DataFrame, features: Sequence[str], target: str, sweeps: int
) -> DataFrame:
    """Fit the model and return ``rows``, target ``total`` and ``factor`` per ``feature`` and ``category``.

    A row's expected value is the overall mean times the factors of its categories; null is its own
    category. Each sweep iterates over the features and updates each factor so that its category's
    expected and actual totals match. The input is aggregated to one cell per combination of categories
    and materialised once; each step writes only one feature's factors.
    """
    if sweeps < 1:
        raise ValueError("The factors need at least one sweep")
    # Wrap each category in a struct to make the join key null-safe.
    categories = (
        struct(col(feature).alias("category")).alias(feature) for feature in features
    )
    aggregates = count("*").alias("rows"), F.sum(target).alias("total")
    with workspace(df.sparkSession) as persist_result:
        cells = materialise(df.groupBy(*categories).agg(*aggregates), "cells")
        mean = cells.agg(F.sum("total") / F.sum("rows")).first()[0] or 0.0

        fitted: dict[str, DataFrame] = {}
        lookups: dict[str, Lookup] = {}
        for feature in list(features) * sweeps:
            other_lookups = {
                other: lookup for other, lookup in lookups.items() if other != feature
            }
            fitted[feature] = materialise(
                _refit_feature_factors(cells, feature, other_lookups, mean), "factors"
            )
            factors = fitted[feature].select(
                feature, col("factor").alias(f"{feature}_factor")
            )
            # Categories do not change between sweeps, so reuse the size measured in the first one.
            lookups[feature] = replace(
                lookups.get(feature) or Lookup(factors, [feature]).measured(),
                table=factors,
            )

        factor_tables = (
            table.select(
                lit(feature).alias("feature"),
                f"{feature}.category",
                "rows",
                "total",
                "factor",
            )
            for feature, table in fitted.items()
        )
        return persist_result(reduce(DataFrame.union, factor_tables), "factors")


def _refit_feature_factors(
    cells: DataFrame, feature: str, other_lookups: dict[str, Lookup], mean: float
) -> DataFrame:
    expected = reduce(
        mul, (col(f"{other}_factor") for other in other_lookups), col("rows") * mean
    )
    factor = null_to_zero(try_divide(F.sum("total"), F.sum(expected)))
    by_category = left_join_lookups(cells, *other_lookups.values()).groupBy(feature)
    return by_category.agg(
        F.sum("rows").alias("rows"),
        F.sum("total").alias("total"),
        factor.alias("factor"),
    )
