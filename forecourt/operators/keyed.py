"""Deduplicate, filter and upsert rows by key. Key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, rank, struct

from forecourt.operators.joins import Lookup


def get_max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per key with the greatest ``order_by`` values. Key columns come first in the result.

    Uses an aggregate rather than a window, so each task shuffles only one row per key and hot keys
    do not cause skew.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    max_row = max_by(struct(*value_columns), struct(*order_by)).alias("_winner")
    return rows.groupBy(*keys).agg(max_row).select(*keys, "_winner.*")


def get_top_rows_with_ties(
    rows: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Return all rows ranked first per key by ``order_by``. Pre-aggregate the input, as ties go to a single task."""
    ranked = rows.withColumn(
        "_rank", rank().over(Window.partitionBy(*keys).orderBy(order_by))
    )
    return ranked.filter(col("_rank") == 1).drop("_rank")


def with_keys_of(rows: DataFrame, wanted: Lookup) -> DataFrame:
    """Semi-join ``rows`` to the measured lookup ``wanted``, shuffling almost no unmatched rows."""
    lookup_keys = _select_with_other_prefix(wanted.table, wanted.keys).hint(
        "broadcast" if wanted.is_small else "merge"
    )
    return wanted.sift(rows).join(
        lookup_keys, _null_safe_join_conditions(wanted.keys), "left_semi"
    )


def anti_join(rows: DataFrame, other_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is not in ``other_rows``."""
    return rows.join(
        _select_with_other_prefix(other_rows, keys),
        _null_safe_join_conditions(keys),
        "left_anti",
    )


def filter_greater_by_key(
    rows: DataFrame, other_rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose ``order_by`` values exceed those of all ``other_rows`` with the same key."""
    other_values = struct(*(col(f"_other_{name}").alias(name) for name in order_by))
    return rows.join(
        _select_with_other_prefix(other_rows, [*keys, *order_by]),
        [*_null_safe_join_conditions(keys), other_values >= struct(*order_by)],
        "left_anti",
    )


def upsert_by_key(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all ``incoming`` rows plus the ``existing`` rows whose key is not in ``incoming``."""
    return anti_join(existing, incoming, keys).unionByName(incoming)


def _select_with_other_prefix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(col(name).alias(f"_other_{name}") for name in columns))


def _null_safe_join_conditions(keys: Sequence[str]) -> list[Column]:
    return [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
