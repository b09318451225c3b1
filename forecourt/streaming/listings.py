"""Streaming jobs for daily listing snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from forecourt.models.cascade import Cascade
from forecourt.operators.cohort import PUBLICATION_KEY, filter_new_listings
from forecourt.sources.tables import KeyedTable
from forecourt.streaming.sinks import MicroBatch, upsert_batches


def collect_cohort(snapshots: DataFrame, path: str) -> DataStreamWriter:
    """Upsert each publication's next-day snapshot into the table at ``path``.

    Duplicates are exact copies, so the upsert is idempotent and does not need to read existing rows.
    """
    table = KeyedTable(snapshots.sparkSession, path, PUBLICATION_KEY)
    return upsert_batches(
        filter_new_listings(snapshots, None), table, lambda batch: batch.rows.distinct()
    )


def score_new_listings(
    snapshots: DataFrame, path: str, cascade: Cascade
) -> DataStreamWriter:
    """Store each publication's two-stage prediction as soon as its next-day snapshot arrives."""

    def score_batch(batch: MicroBatch) -> DataFrame:
        scored_df = cascade.score(batch.rows.distinct())
        return scored_df.select(
            *PUBLICATION_KEY, "lead_probability", "route", "final_prediction"
        )

    required_columns = list(dict.fromkeys([*PUBLICATION_KEY, *cascade.columns]))
    table = KeyedTable(snapshots.sparkSession, path, PUBLICATION_KEY)
    return upsert_batches(
        filter_new_listings(snapshots, None, required_columns), table, score_batch
    )
