"""Streaming sources: Parquet landing directories and backfills from stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from forecourt.sources.scratch import scratch_path
from forecourt.sources.warehouse import Warehouse

BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class ReplayConfig:
    """Settings for replaying a table unchanged in ``count`` equal-width ranges of the numeric ``arrival`` column."""

    arrival: Column
    count: int = 3


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read Parquet files as a stream as they arrive in a directory.

    Each micro-batch includes as many whole files as fit in ``batch_bytes``, with a minimum of one.
    """
    # By default, Spark ignores files modified more than a week before the newest one.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)
        .parquet(path)
    )


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a streaming job until it has processed all available data, then stop it."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    warehouse: Warehouse,
    table: str,
    job: Callable[[DataFrame], DataStreamWriter],
    batch_bytes: int = BATCH_BYTES,
    redelivery: ReplayConfig | None = None,
) -> None:
    """Run a streaming job over an entire table, reading directly from its directory.

    If ``redelivery`` is set, rows are instead copied to a landing directory in chunks, and the job restarts from
    its checkpoint for each chunk. This replays history in order and splits a single-file table into batches.
    """
    spark, df = warehouse.spark, warehouse[table]
    if redelivery is None:
        run_until_caught_up(
            job(
                read_parquet_stream(
                    spark, warehouse.address(table), df.schema, batch_bytes
                )
            )
        )
        return

    landing_path = scratch_path(spark, "inbox")
    arrival = redelivery.arrival
    num_chunks = redelivery.count
    first, last = (
        bound or 0 for bound in df.agg(F.min(arrival), F.max(arrival)).first()
    )
    for start, stop in pairwise(
        first + (last + 1 - first) * index // num_chunks
        for index in range(num_chunks + 1)
    ):
        df.filter(arrival.between(start, stop - 1)).write.mode("append").parquet(
            landing_path
        )
        run_until_caught_up(
            job(read_parquet_stream(spark, landing_path, df.schema, batch_bytes))
        )
