"""Validate source schemas and run row-level data quality checks before a build.

Each table is aggregated by key before it is joined, so hot keys cannot skew the joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from forecourt.functions.dates import partition_date
from forecourt.functions.missing import nan_to_null, null_to_zero
from forecourt.operators.dealers import END, START
from forecourt.sources.schemas import TABLES, check_schema
from forecourt.sources.tables import Table
from forecourt.sources.warehouse import Warehouse

BUILD_SOURCES = (
    "listing_snapshots",
    "event_counters",
    "vehicles",
    "catalogue",
    "contracts",
    "products",
)


def validate_sources(warehouse: Warehouse, output_path: str) -> DataFrame:
    """Raise on a source schema mismatch; otherwise write and return the results of :func:`run_row_checks`."""
    for table_name in BUILD_SOURCES:
        check_schema(
            table_name, warehouse.stored_schema(table_name), TABLES[table_name]
        )
    return Table(warehouse.spark, output_path).replace(run_row_checks(warehouse))


def run_row_checks(warehouse: Warehouse) -> DataFrame:
    """Return ``rows_checked`` and ``rows_failed`` for each ``check_name``. A row may fail several checks."""
    checks = (
        _check_snapshots,
        _check_counters,
        _check_vehicles,
        _check_contracts,
        _check_catalogue,
    )
    return reduce(DataFrame.unionByName, (check(warehouse) for check in checks))


def _check_snapshots(warehouse: Warehouse) -> DataFrame:
    # Snapshots with the same listing and load date are exact duplicates, so other columns need not be compared.
    has_date_mismatch = ~col("date_snapshot").eqNullSafe(partition_date())
    snapshot_counts = (
        warehouse["listing_snapshots"]
        .groupBy("reference", partition_date(), "vehicle_id")
        .agg(count("*").alias("rows"), count_if(has_date_mismatch).alias("misdated"))
    )
    vehicle_counts = snapshot_counts.groupBy("vehicle_id").agg(
        F.sum("rows").alias("rows"),
        F.sum(col("rows") - 1).alias("repeats"),
        F.sum("misdated").alias("misdated"),
    )
    return _summarise_checks(
        _with_orphan_counts(
            vehicle_counts, "vehicle_id", warehouse["vehicles"], "vehicle_id"
        ),
        snapshot_repeat=col("repeats"),
        snapshot_date_mismatch=col("misdated"),
        snapshot_unknown_vehicle=col("dangling"),
    )


def _check_counters(warehouse: Warehouse) -> DataFrame:
    late_count = count_if(col("date_snapshot") < partition_date()).alias("late")
    listing_counts = (
        warehouse["event_counters"]
        .groupBy("classified_ref")
        .agg(count("*").alias("rows"), late_count)
    )
    return _summarise_checks(
        _with_orphan_counts(
            listing_counts,
            "classified_ref",
            warehouse["listing_snapshots"],
            "reference",
        ),
        counter_late=col("late"),
        counter_orphan=col("dangling"),
    )


def _check_vehicles(warehouse: Warehouse) -> DataFrame:
    vehicles_df = warehouse["vehicles"]
    record_counts = vehicles_df.groupBy(*vehicles_df.columns).count()
    vehicle_counts = record_counts.groupBy("vehicle_id").agg(
        F.sum("count").alias("rows"), count("*").alias("records")
    )
    return _summarise_checks(
        vehicle_counts, vehicle_conflict=when(col("records") > 1, col("rows"))
    )


def _check_contracts(warehouse: Warehouse) -> DataFrame:
    invalid_period_count = count_if(~(col(START) <= col(END)).eqNullSafe(True))
    product_counts = (
        warehouse["contracts"]
        .groupBy("pk_produit_id")
        .agg(count("*").alias("rows"), invalid_period_count.alias("bad_period"))
    )
    return _summarise_checks(
        _with_orphan_counts(
            product_counts, "pk_produit_id", warehouse["products"], "pk_produit_id"
        ),
        contract_bad_period=col("bad_period"),
        contract_unknown_product=col("dangling"),
    )


def _check_catalogue(warehouse: Warehouse) -> DataFrame:
    invalid_price_flag = when(nan_to_null(col("v_specs_price")) > 0, 0).otherwise(1)
    return _summarise_checks(
        warehouse["catalogue"].withColumn("rows", lit(1)),
        catalogue_no_price=invalid_price_flag,
    )


def _with_orphan_counts(
    key_counts: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Add a ``dangling`` column, set to ``rows`` where the foreign key is null or missing from ``parent_df``."""
    parent_keys_df = parent_df.select(col(parent_key).alias("known")).distinct()
    joined_df = key_counts.join(
        parent_keys_df, col(foreign_key) == col("known"), "left"
    )
    return joined_df.withColumn("dangling", when(col("known").isNull(), col("rows")))


def _summarise_checks(counts: DataFrame, **failure_exprs: Column) -> DataFrame:
    """Sum ``rows`` and each named failure count, returning one row per check."""
    totals_df = counts.agg(
        null_to_zero(F.sum("rows")).alias("rows_checked"),
        *(
            null_to_zero(F.sum(expr)).alias(check_name)
            for check_name, expr in failure_exprs.items()
        ),
    )
    results_df = totals_df.unpivot(
        "rows_checked", list(failure_exprs), "check_name", "rows_failed"
    )
    return results_df.select("check_name", "rows_checked", "rows_failed")
