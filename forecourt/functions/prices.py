"""Price comparison expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide

from forecourt.functions.missing import nan_to_null

# Added to the mean price to avoid division by zero.
PRICE_EPSILON = 1e-6

# Default ratio for a missing price, which treats it as equal to the mean.
NEUTRAL_RATIO = 1.0


def price_ratio(price: Column, mean_price: Column) -> Column:
    """Return the ratio of ``price`` to ``mean_price``, or ``NEUTRAL_RATIO`` if either is missing."""
    return coalesce(
        nan_to_null(try_divide(price, mean_price + PRICE_EPSILON)), lit(NEUTRAL_RATIO)
    )
