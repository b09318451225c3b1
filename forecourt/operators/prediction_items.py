"""Validate and deduplicate write requests for the prediction store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from forecourt.functions.parsing import DECIMAL_PATTERN, is_full_match
from forecourt.operators.keyed import get_max_row_per_key

ITEM_KEY = ["reference"]

# Columns that order a listing's items by recency; greater values are newer.
RECENCY_COLUMNS = ["put_at", "put_id"]


def get_rejected_items(items: DataFrame) -> DataFrame:
    """Return the distinct invalid items with their rejection ``reason``."""
    return (
        items.withColumn("reason", _rejection_reason())
        .filter(col("reason").isNotNull())
        .distinct()
    )


def get_latest_items(items: DataFrame) -> DataFrame:
    """Return the latest valid item for each listing."""
    return get_max_row_per_key(
        items.filter(_rejection_reason().isNull()), ITEM_KEY, RECENCY_COLUMNS
    )


def _rejection_reason() -> Column:
    has_key = coalesce("reference", lit("")) != ""
    has_numeric_value = is_full_match(coalesce("item_value", lit("")), DECIMAL_PATTERN)
    return when(~has_key, "no_reference").when(~has_numeric_value, "bad_value")
