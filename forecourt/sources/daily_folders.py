"""Read and write tables partitioned by load date: ``year=2024/month=03/day=25``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.config import Period
from forecourt.functions.dates import loaded_during
from forecourt.sources.schemas import LOAD_DAY


def overwrite_daily_partitions(df: DataFrame, path: str) -> None:
    """Overwrite the daily partitions present in ``df``, leaving all others unchanged.

    The rebalance hint writes a small partition as one file and splits a large one across multiple tasks.
    """
    writer = df.hint("rebalance", *LOAD_DAY.names).write.partitionBy(*LOAD_DAY.names)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_daily_partitions(
    spark: SparkSession, path: str, schema: StructType, period: Period
) -> DataFrame:
    """Read the rows loaded during ``period``, pruning all other partitions."""
    return spark.read.schema(schema).parquet(path).filter(loaded_during(period))
