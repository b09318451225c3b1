"""Helpers for managing Spark catalog tables, which expose results to other teams through SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database at ``location`` if it does not exist."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        {"name": name, "location": location},
    )


def drop_database(spark: SparkSession, name: str) -> None:
    """Drop a database if it exists. The database must be empty."""
    spark.sql("DROP DATABASE IF EXISTS IDENTIFIER(:name) RESTRICT", {"name": name})


def create_table(spark: SparkSession, name: str, schema: StructType) -> None:
    """Create an empty Parquet table with the given schema if it does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) USING parquet",
        {"name": name},
    )


def insert_rows(name: str, df: DataFrame) -> None:
    """Append ``df`` to an existing table, matching columns by name. Both must have the same set of columns."""
    table_cols = df.sparkSession.table(name).columns
    if sorted(df.columns) != sorted(table_cols):
        raise ValueError(f"{name} has the columns {table_cols}, not {df.columns}")
    df.select(*table_cols).write.insertInto(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
