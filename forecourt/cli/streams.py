"""Streaming commands that incrementally update tables from Parquet files in a landing directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from forecourt.cli.modelling import LEAD_MODEL, SEGMENT_MODELS, segment_paths_of
from forecourt.cli.options import (
    Commands,
    marketplace_from_options,
    market_options,
    path,
    period_from_options,
    period_options,
    warehouse_from_options,
    warehouse_options,
)
from forecourt.models.cascade import Cascade
from forecourt.plans.listing_tables import get_distinct_new_listings
from forecourt.sources.schemas import TABLES
from forecourt.streaming import counters, listings, predictions
from forecourt.streaming.feeds import (
    BATCH_BYTES,
    run_until_caught_up,
    read_parquet_stream,
)

commands = Commands()


def _stream_options(parser: ArgumentParser) -> None:
    path("--inbox", "folder in which the Parquet files land")(parser)
    path("--table", "keyed table to maintain; it also holds the stream's checkpoint")(
        parser
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="most bytes of files to take at once",
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes'; else catch up and stop",
    )


@commands.add(_stream_options)
def stream_cohort(spark: SparkSession, options: Namespace) -> None:
    """Ingest new listings from the snapshot stream."""
    _run_stream(
        listings.collect_cohort(
            _read_input_stream(spark, options, "listing_snapshots"), options.table
        ),
        options,
    )


@commands.add(_stream_options, LEAD_MODEL, SEGMENT_MODELS)
def stream_scores(spark: SparkSession, options: Namespace) -> None:
    """Score new listings from the snapshot stream."""
    cascade = Cascade.load(spark, options.lead_model, segment_paths_of(options))
    _run_stream(
        listings.score_new_listings(
            _read_input_stream(spark, options, "listing_snapshots"),
            options.table,
            cascade,
        ),
        options,
    )


@commands.add(_stream_options, warehouse_options, period_options)
def stream_outcomes(spark: SparkSession, options: Namespace) -> None:
    """Update the outcomes of a period's listings from the event counter stream."""
    warehouse = warehouse_from_options(spark, options)
    listings_df = get_distinct_new_listings(warehouse, period_from_options(options))
    stream_df = _read_input_stream(spark, options, "event_counters")
    _run_stream(
        counters.track_outcomes(
            stream_df, options.table, listings_df, warehouse.market
        ),
        options,
    )


@commands.add(_stream_options)
def stream_latest_counters(spark: SparkSession, options: Namespace) -> None:
    """Update the latest value of each counter series."""
    _run_stream(
        counters.track_latest_counters(
            _read_input_stream(spark, options, "event_counters"), options.table
        ),
        options,
    )


@commands.add(_stream_options, market_options)
def stream_daily_activity(spark: SparkSession, options: Namespace) -> None:
    """Update the daily counts of listings with impressions, views and contacts."""
    stream_df = _read_input_stream(spark, options, "event_counters")
    _run_stream(
        counters.track_daily_activity(
            stream_df, options.table, marketplace_from_options(options)
        ),
        options,
    )


@commands.add(_stream_options, path("--rejects", "table for the invalid items"))
def stream_predictions(spark: SparkSession, options: Namespace) -> None:
    """Apply incoming prediction items to the keyed table."""
    stream_df = _read_input_stream(spark, options, "prediction_items")
    _run_stream(
        predictions.apply_items(stream_df, options.table, options.rejects), options
    )


def _read_input_stream(
    spark: SparkSession, options: Namespace, table_name: str
) -> DataFrame:
    return read_parquet_stream(
        spark, options.inbox, TABLES[table_name], options.batch_bytes
    )


def _run_stream(writer: DataStreamWriter, options: Namespace) -> None:
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_until_caught_up(writer)
