"""Estimate the in-memory size of DataFrames for broadcasting, and read the broadcast threshold."""

from __future__ import annotations

import re
from collections.abc import Callable
from time import monotonic, sleep

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from forecourt.functions.names import quoted_col

_BYTES_PER_FIELD = 8

_METRICS_TIMEOUT_SECONDS = 30


def measure_bytes_in_memory(df: DataFrame) -> int:
    """Estimate the uncompressed size of ``df`` in bytes. Triggers a job that scans its variable-length columns."""
    return df.agg(F.sum(row_bytes(df.schema))).first()[0] or 0


def store_and_measure(
    df: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Call ``store`` on ``df`` and return its result with the uncompressed size observed during the write."""
    observation = Observation()
    stored_df = store(
        df.observe(observation, F.sum(row_bytes(df.schema)).alias("bytes"))
    )
    # The metric arrives as a listener event, which a busy application may drop, so wait with a timeout.
    metrics_future = observation._jo.future()
    deadline = monotonic() + _METRICS_TIMEOUT_SECONDS
    while not metrics_future.isCompleted():
        if monotonic() > deadline:
            return stored_df, measure_bytes_in_memory(stored_df)
        sleep(0.005)
    return stored_df, observation.get["bytes"] or 0


def row_bytes(schema: StructType) -> Column:
    """Return an expression that estimates the uncompressed size of a row in bytes."""
    return sum(
        (
            _estimate_value_bytes(quoted_col(field.name), field.dataType)
            for field in schema
        ),
        _BYTES_PER_FIELD + _zero(),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Read a size setting such as ``128m`` and convert it to bytes."""
    setting = spark.conf.get(name).strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    match data_type:
        case StructType():
            return sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                _BYTES_PER_FIELD,
            )
        case StringType() | BinaryType():
            length = octet_length(value)
        case ArrayType():
            length = aggregate(
                value,
                _zero(),
                lambda acc, element: acc
                + _estimate_value_bytes(element, data_type.elementType),
            )
        case MapType():
            length = octet_length(value.cast("string"))
        case _:
            return _BYTES_PER_FIELD
    return coalesce(length, _zero()) + _BYTES_PER_FIELD


def _zero() -> Column:
    return lit(0).cast("long")
