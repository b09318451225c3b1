"""Streaming jobs for event counters, handling late, duplicate and corrected reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from forecourt.config import Marketplace
from forecourt.functions.dates import partition_date
from forecourt.functions.missing import all_not_null
from forecourt.operators.events import (
    SERIES_KEYS,
    get_latest_counter_values,
    pack_counter_reports,
    filter_valid_counters,
    select_valid_events,
    with_metric_names,
)
from forecourt.operators.outcomes import (
    update_totals,
    compute_listing_totals,
    get_affected_listings,
)
from forecourt.sources.scratch import materialise
from forecourt.sources.tables import KeyedTable
from forecourt.streaming.ledgers import deduplicate_across_batches
from forecourt.streaming.sinks import (
    MicroBatch,
    filter_newer_than_stored,
    upsert_batches,
)

ACTIVITY_KEY = ["event_date", "metric"]
_ACTIVITY_MEASURES = ["n_reports", "n_late", "n_listings"]


def track_latest_counters(counters: DataFrame, path: str) -> DataStreamWriter:
    """Maintain a table with the latest value of each counter series."""

    def merge_batch(batch: MicroBatch) -> DataFrame:
        recency_columns = ["event_date", "partition_date", "running_total"]
        return filter_newer_than_stored(
            get_latest_counter_values(batch.rows), batch, SERIES_KEYS, recency_columns
        )

    return upsert_batches(
        pack_counter_reports(counters),
        KeyedTable(counters.sparkSession, path, SERIES_KEYS),
        merge_batch,
    )


def track_outcomes(
    counters: DataFrame, path: str, listings: DataFrame, market: Marketplace
) -> DataStreamWriter:
    """Maintain 45-day totals for ``listings``, which must have ``reference`` and ``date_snapshot`` columns.

    The first batch writes all listings; later batches upsert only those that change.
    """

    def merge_batch(batch: MicroBatch) -> DataFrame:
        if batch.find is None:
            return compute_listing_totals(listings, batch.rows)
        return update_totals(batch.find(get_affected_listings(batch.rows)), batch.rows)

    table = KeyedTable(counters.sparkSession, path, ["reference"])
    return upsert_batches(select_valid_events(counters, market), table, merge_batch)


def track_daily_activity(
    counters: DataFrame, path: str, market: Marketplace
) -> DataStreamWriter:
    """Maintain exact distinct counts of reports, late reports and listings per event date and metric.

    Reports and daily active listings are counted only in the first batch that contains them, so the stored
    counts can be updated additively. Two ledgers in the table directory hold the deduplication state.
    """
    valid_df = filter_valid_counters(counters, market).filter(
        all_not_null("classified_ref", "date_snapshot")
    )
    dated_df = valid_df.withColumns(
        {"event_date": col("date_snapshot"), "loaded_on": partition_date()}
    )

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy(*ACTIVITY_KEY).agg(
            *(F.sum(measure).alias(measure) for measure in _ACTIVITY_MEASURES)
        )

    def merge_batch(batch: MicroBatch) -> DataFrame:
        new_reports_df = deduplicate_across_batches(
            batch.rows, "loaded_on", f"{path}/seen_reports", batch.number
        )
        active_listings_df = new_reports_df.select(*ACTIVITY_KEY, "classified_ref")
        new_listings_df = deduplicate_across_batches(
            active_listings_df, "event_date", f"{path}/seen_listings", batch.number
        )

        is_late = (col("loaded_on") > col("event_date")).cast("int")
        report_counts_df = new_reports_df.select(*ACTIVITY_KEY, lit(1), is_late, lit(0))
        listing_counts_df = new_listings_df.select(
            *ACTIVITY_KEY, lit(0), lit(0), lit(1)
        )
        delta_df = with_metric_names(
            sum_measures(
                report_counts_df.union(listing_counts_df).toDF(
                    *ACTIVITY_KEY, *_ACTIVITY_MEASURES
                )
            )
        )
        if batch.find is None:
            return delta_df
        delta_df = materialise(delta_df, "activity")
        return sum_measures(delta_df.unionByName(batch.find(delta_df)))

    table = KeyedTable(counters.sparkSession, path, ACTIVITY_KEY)
    return upsert_batches(
        dated_df.select(*ACTIVITY_KEY, *SERIES_KEYS, "nb_occurence_total", "loaded_on"),
        table,
        merge_batch,
    )
