"""Apply a stream of write requests to the prediction store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from forecourt.operators.prediction_items import (
    ITEM_KEY,
    RECENCY_COLUMNS,
    get_latest_items,
)
from forecourt.plans.publishing import get_prediction_store, set_aside_invalid
from forecourt.streaming.sinks import (
    MicroBatch,
    filter_newer_than_stored,
    upsert_batches,
)


def apply_items(items: DataFrame, path: str, rejects_path: str) -> DataStreamWriter:
    """Upsert the latest valid item for each listing, and quarantine invalid items with a rejection reason.

    Batch jobs publish to the same store, so items are compared with the stored rows rather than streaming state.
    """

    def merge_batch(batch: MicroBatch) -> DataFrame:
        set_aside_invalid(batch.rows, rejects_path)
        return filter_newer_than_stored(
            get_latest_items(batch.rows), batch, ITEM_KEY, RECENCY_COLUMNS
        )

    return upsert_batches(
        items, get_prediction_store(items.sparkSession, path), merge_batch
    )
