"""Access to a marketplace's input tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.config import Marketplace
from forecourt.sources.schemas import TABLES


@dataclass(frozen=True)
class Warehouse:
    """Input tables stored as Parquet files or directories at ``<location>/<table>.parquet``.

    ``warehouse["vehicles"]`` reads a table with its declared schema. This skips schema inference and
    prevents partition values such as ``month=01`` from being parsed as numbers.
    """

    spark: SparkSession = field(repr=False)
    location: str
    market: Marketplace = Marketplace()

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table]).parquet(self.address(table))

    def address(self, table: str) -> str:
        """Return the table's location."""
        return f"{self.location}/{table}.parquet"

    def stored_schema(self, table: str) -> StructType:
        """Return the table's actual schema, which may differ from the declared one."""
        return self.spark.read.parquet(self.address(table)).schema


class CatalogWarehouse(Warehouse):
    """Input tables registered in a Spark catalog; ``location`` is ``database`` or ``catalog.database``."""

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.table(self.address(table)).select(*TABLES[table].names)

    def address(self, table: str) -> str:
        return f"{self.location}.{table}"

    def stored_schema(self, table: str) -> StructType:
        return self.spark.table(self.address(table)).schema
