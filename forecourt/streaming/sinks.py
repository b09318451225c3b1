"""Write a stream to a keyed table with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from forecourt.operators.keyed import filter_greater_by_key
from forecourt.sources.files import Folder
from forecourt.sources.scratch import materialise, workspace
from forecourt.sources.tables import RowLookup, KeyedTable


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's ``rows``, batch ID (``number``) and stored-row lookup (``find``, ``None`` for a new table)."""

    rows: DataFrame
    number: int
    find: RowLookup | None


def upsert_batches(
    stream_df: DataFrame, table: KeyedTable, merge_fn: Callable[[MicroBatch], DataFrame]
) -> DataStreamWriter:
    """Return a writer that upserts each batch's ``merge_fn`` result, which must have at most one row per key.

    The query ID and batch ID are committed with the rows. A batch that Spark replays after a crash is detected
    and skipped, so even additive merges are idempotent. A different query ID means the checkpoint was lost and
    the query cannot tell what has been written, so it is rejected. For this reason, the checkpoint is stored
    in the table directory. A batch's intermediate results are deleted after it is committed.
    """
    checkpoint = Folder(table.spark, f"{table.path}/_checkpoint")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]

        def merge_if_new(
            lookup: RowLookup | None, notes: dict[str, Any]
        ) -> tuple[DataFrame, dict[str, Any]] | None:
            if notes.get("stream", query_id) != query_id:
                raise RuntimeError(
                    f"{table.path} was fed from another checkpoint; restore it, or fill a new table"
                )
            if batch_id <= notes.get("batch", -1):
                return None
            return merge_fn(MicroBatch(batch_df, batch_id, lookup)), {
                "stream": query_id,
                "batch": batch_id,
            }

        with workspace(table.spark):
            table.merge(merge_if_new)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint.path
    )


def filter_newer_than_stored(
    latest_df: DataFrame,
    batch: MicroBatch,
    keys: Sequence[str],
    recency_columns: Sequence[str],
) -> DataFrame:
    """Return the rows of ``latest_df`` (one per key) that have a new key or are newer than the stored row."""
    if batch.find is None:
        return latest_df
    latest_df = materialise(latest_df, "newest")
    return filter_greater_by_key(
        latest_df, batch.find(latest_df), keys, recency_columns
    )
