"""Publish predictions to the keyed table or an external key-value store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from forecourt.config import Period
from forecourt.functions.dates import partition_date
from forecourt.operators.cohort import filter_online
from forecourt.operators.keyed import get_max_row_per_key
from forecourt.operators.prediction_items import (
    ITEM_KEY,
    get_latest_items,
    get_rejected_items,
)
from forecourt.session import run_concurrently
from forecourt.sources.csv_files import read_csv, write_csv
from forecourt.sources.item_stores import WriterFactory, push_items
from forecourt.sources.schemas import SCORING_FIELDS
from forecourt.sources.scratch import materialise
from forecourt.sources.tables import KeyedTable


def get_prediction_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that holds one prediction per listing."""
    return KeyedTable(spark, path, ITEM_KEY)


def set_aside_invalid(items: DataFrame, rejects_path: str) -> None:
    """Upsert invalid items and their rejection reasons into the rejects table."""
    KeyedTable(items.sparkSession, rejects_path, ["put_id"]).upsert(
        get_rejected_items(items), check_keys=False
    )


def publish_items(items: DataFrame, store_path: str, rejects_path: str) -> DataFrame:
    """Upsert the batch's latest valid item per listing and quarantine invalid items with a rejection reason.

    Returns the updated store with each listing's ``outcome``: ``kept``, ``replaced`` or ``inserted``.
    """
    store = get_prediction_store(items.sparkSession, store_path)
    previous_df = store.read() if store.exists() else None
    upsert_task = partial(store.upsert, get_latest_items(items), check_keys=False)
    upserted_df, _ = run_concurrently(
        items.sparkSession, upsert_task, partial(set_aside_invalid, items, rejects_path)
    )
    if previous_df is None:
        return store.read().withColumn("outcome", lit("inserted"))

    existing_keys = previous_df.select(*ITEM_KEY, lit("replaced").alias("outcome"))
    upsert_outcomes = (
        upserted_df.select(*ITEM_KEY)
        .join(existing_keys, ITEM_KEY, "left")
        .fillna({"outcome": "inserted"})
    )
    return (
        store.read().join(upsert_outcomes, ITEM_KEY, "left").fillna({"outcome": "kept"})
    )


def reconcile_store(
    snapshots: DataFrame, period: Period, store_path: str, export_path: str
) -> DataFrame:
    """Delete predictions for listings never online during ``period`` and export unscored online listings.

    The CSV at ``export_path`` holds each unscored listing's latest online snapshot in the period. It is
    overwritten before the store is modified, and only buckets with deletions are rewritten. Both outputs
    remain usable after a failure, and the job is idempotent.

    Returns each stored or online ``reference`` with its ``action``: ``kept`` or ``removed``, along with
    the stored ``item``, or ``to_score``, along with the ``listing`` reloaded from the export.
    """
    store = get_prediction_store(snapshots.sparkSession, store_path)

    def read_stored_items() -> DataFrame:
        return store.read().select(*ITEM_KEY, struct("*").alias("item"))

    online_snapshots = filter_online(snapshots, period).select(
        *SCORING_FIELDS.names, partition_date().alias("loaded_on")
    )
    latest_snapshots = get_max_row_per_key(online_snapshots, ITEM_KEY, ["loaded_on"])
    is_offline = col("loaded_on").isNull()
    is_unscored = col("item").isNull()
    unmatched_df = materialise(
        read_stored_items()
        .join(latest_snapshots, ITEM_KEY, "full")
        .filter(is_offline | is_unscored),
        "unmatched",
    )
    removed_df = unmatched_df.filter(is_offline).select(*ITEM_KEY, "item")

    write_csv(
        unmatched_df.filter(is_unscored).select(*SCORING_FIELDS.names), export_path
    )
    store.delete_keys(removed_df)

    # An empty reference is read back from CSV as null. References are never null, so restore the empty string.
    unscored_df = read_csv(store.spark, export_path, SCORING_FIELDS).select(
        coalesce("reference", lit("")).alias("reference"), struct("*").alias("listing")
    )
    stored_df = (
        read_stored_items()
        .withColumn("action", lit("kept"))
        .union(removed_df.withColumn("action", lit("removed")))
    )
    return stored_df.unionByName(
        unscored_df.withColumn("action", lit("to_score")), allowMissingColumns=True
    )


def push_latest_items(items: DataFrame, writer_factory: WriterFactory) -> None:
    """Write each listing's latest valid item to an external store from the executors."""
    records = get_latest_items(items).select(
        "reference", "model_name", col("item_value").alias("final_prediction")
    )
    push_items(records, writer_factory)
