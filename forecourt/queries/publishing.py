"""Queries that publish prediction items to the keyed table and to an external store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from forecourt.config import Period
from forecourt.plans.publishing import publish_items, push_latest_items, reconcile_store
from forecourt.queries.standard import SCORING_PERIOD, loaded_during_sql
from forecourt.sources.item_stores import FolderStore
from forecourt.sources.scratch import scratch_path
from forecourt.sources.warehouse import Warehouse

RECONCILIATION_PERIOD = Period.of("2024-07-30", "2024-08-02")

_VALID_ITEMS_SQL = r"SELECT * FROM prediction_items WHERE reference <> '' AND item_value SIMILAR TO '-?\d+(\.\d+)?'"

LATEST_ITEMS_SQL = f"""
SELECT DISTINCT ON (reference) reference, put_id, put_at, model_name, item_value FROM ({_VALID_ITEMS_SQL})
ORDER BY put_at DESC, put_id DESC"""


def publish_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the items predating the scoring period, then the later ones, and return each listing's merge outcome."""
    return _publish_in_two_batches(
        Warehouse(spark, data_dir), scratch_path(spark, "predictions")
    )


PUBLISH_PREDICTIONS_SQL = f"""
SELECT * FROM ({LATEST_ITEMS_SQL}) JOIN (
    SELECT reference,
        CASE WHEN max(put_at) < '{SCORING_PERIOD.start}' THEN 'kept'
             WHEN min(put_at) < '{SCORING_PERIOD.start}' THEN 'replaced' ELSE 'inserted' END AS outcome
    FROM ({_VALID_ITEMS_SQL}) GROUP BY ALL) USING (reference)"""


def reconcile_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published items with the listings online in the last four days, and export unscored listings."""
    warehouse = Warehouse(spark, data_dir)
    folder = scratch_path(spark, "predictions")
    _publish_in_two_batches(warehouse, folder)
    actions = reconcile_store(
        warehouse["listing_snapshots"],
        RECONCILIATION_PERIOD,
        f"{folder}/store",
        f"{folder}/to_score",
    )
    listing_columns = (
        "listing.date_snapshot",
        "listing.vehicle_version",
        "listing.price",
    )
    return actions.select(
        "reference", "action", "item.put_id", "item.item_value", *listing_columns
    )


RECONCILE_PREDICTION_STORE_SQL = f"""
SELECT reference, CASE WHEN put_id IS NULL THEN 'to_score' WHEN is_live THEN 'kept' ELSE 'removed' END AS action,
    put_id, item_value, if(put_id IS NULL, date_snapshot, NULL) AS date_snapshot,
    if(put_id IS NULL, nullif(vehicle_version, ''), NULL) AS vehicle_version, if(put_id IS NULL, price, NULL) AS price
FROM ({LATEST_ITEMS_SQL}) FULL JOIN (
    SELECT DISTINCT ON (reference) reference, date_snapshot, vehicle_version, price, true AS is_live
    FROM listing_snapshots WHERE f_status_online AND {loaded_during_sql(RECONCILIATION_PERIOD)}
    ORDER BY year DESC, month DESC, day DESC) USING (reference)"""


def push_prediction_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's latest item to a file-based stand-in for a key-value store and return its contents."""
    store = FolderStore(spark, scratch_path(spark, "item_store"), key="reference")
    push_latest_items(Warehouse(spark, data_dir)["prediction_items"], store.writer())
    return store.read().select(
        "reference", explode("item").alias("attribute_name", "attribute_value")
    )


PUSH_PREDICTION_ITEMS_SQL = f"""
SELECT * FROM (
    SELECT reference, unnest(['reference', 'model_name', 'final_prediction']) AS attribute_name,
        unnest([reference, model_name, item_value]) AS attribute_value
    FROM ({LATEST_ITEMS_SQL}))
WHERE attribute_value IS NOT NULL"""


def _publish_in_two_batches(warehouse: Warehouse, folder: str) -> DataFrame:
    items = warehouse["prediction_items"]
    in_first_batch = col("put_at") < lit(SCORING_PERIOD.start).cast("timestamp_ntz")
    publish_items(items.filter(in_first_batch), f"{folder}/store", f"{folder}/rejects")
    return publish_items(
        items.filter(~in_first_batch), f"{folder}/store", f"{folder}/rejects"
    )
