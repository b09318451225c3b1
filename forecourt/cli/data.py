"""Commands for loading, validating and building tables."""

from __future__ import annotations

import os
from argparse import Namespace
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from forecourt.cli.options import (
    Commands,
    date_option,
    write_or_preview,
    option,
    output_options,
    key_value_option,
    path,
    period_from_options,
    period_options,
    warehouse_from_options,
    warehouse_options,
)
from forecourt.config import Period
from forecourt.operators.target_means import compute_lookup_coverage
from forecourt.plans import (
    extracts,
    features,
    listing_tables,
    outcome_table,
    stages,
    validation,
)
from forecourt.sources import daily_folders
from forecourt.sources.csv_files import write_csv
from forecourt.sources.database import Database, Value, read_query
from forecourt.sources.exports import Export
from forecourt.sources.schemas import TABLES
from forecourt.sources.tables import Table
from forecourt.sources.versions import VersionLog

commands = Commands()

_TARGET_OPTION = path("--target", "table to write, replacing an earlier one")
_EXPORT_OPTION = path(
    "--export", "folder for the CSV files, replacing an earlier export"
)
_LOOKUPS_OPTION = path("--lookups", "the lookups saved in training")
_TABLE_OPTION = path("--table", "stored table")

_VALUE_PARSERS = {"text": str, "number": Decimal, "date": date.fromisoformat}
_JDBC_QUERY_OPTIONS = (
    option("--url", "JDBC address", required=True),
    option("--query", "SQL for the database to run", required=True),
    *(
        key_value_option(
            f"--{type_name}", f"the {type_name} that :NAME stands for in the query"
        )
        for type_name in _VALUE_PARSERS
    ),
    option("--split-on", "numeric or date column by which to read in parallel"),
    option(
        "--connections",
        "most connections at once",
        type=int,
        default=Database.connections,
    ),
    key_value_option("--setting", "a JDBC option, such as user=analyst"),
    key_value_option(
        "--secret", "a JDBC option whose value is in the named environment variable"
    ),
)


@commands.add(warehouse_options, _TARGET_OPTION)
def validate_sources(spark: SparkSession, options: Namespace) -> None:
    """Validate the source schemas and count rows with data quality issues that would affect a build."""
    validation.validate_sources(
        warehouse_from_options(spark, options), options.target
    ).show(truncate=False)


@commands.add(
    warehouse_options,
    period_options,
    _TARGET_OPTION,
    date_option(
        "--events-end",
        "also count events loaded up to this day, so late listings get a full window",
        required=False,
    ),
)
def build_training_table(spark: SparkSession, options: Namespace) -> None:
    """Build the training table of new listings with their options, 45-day outcomes and seller subscription."""
    event_period = Period(options.start, options.events_end or options.end)
    listing_tables.build_training_table(
        warehouse_from_options(spark, options),
        period_from_options(options),
        options.target,
        event_period,
    )


@commands.add(warehouse_options, period_options, _TARGET_OPTION)
def build_inference_table(spark: SparkSession, options: Namespace) -> None:
    """Build the inference table of new listings to score, without outcomes."""
    listing_tables.build_inference_table(
        warehouse_from_options(spark, options),
        period_from_options(options),
        options.target,
    )


@commands.add(
    option("stage", "the stage", choices=stages.STAGES),
    warehouse_options,
    period_options,
    _TARGET_OPTION,
)
def build_stage(spark: SparkSession, options: Namespace) -> None:
    """Materialise one stage of the training build directly from the source tables."""
    stages.build_stage(
        warehouse_from_options(spark, options),
        period_from_options(options),
        options.stage,
        options.target,
    )


@commands.add(
    warehouse_options,
    period_options,
    path("--folder", "folder for the stage tables"),
    option(
        "--through",
        "pause after this stage number",
        type=int,
        default=len(stages.STAGES),
    ),
    option("--start-over", "do not continue a stopped run", action="store_true"),
)
def build_stages(spark: SparkSession, options: Namespace) -> None:
    """Materialise all twelve stages of the training build, resuming an incomplete run."""
    warehouse = warehouse_from_options(spark, options)
    period = period_from_options(options)
    stage_tables = stages.build_stages(
        warehouse, period, options.folder, options.through, not options.start_over
    )
    stages.get_stage_sizes(stage_tables).show(truncate=False)


@commands.add(
    warehouse_options,
    period_options,
    _EXPORT_OPTION,
    path("--lookups", "where to save the fitted lookups"),
)
def prepare_training_features(spark: SparkSession, options: Namespace) -> None:
    """Export the labelled features as CSV and save the fitted lookups."""
    warehouse = warehouse_from_options(spark, options)
    features.prepare_training_features(
        warehouse, period_from_options(options), options.export, options.lookups
    )


@commands.add(warehouse_options, period_options, _EXPORT_OPTION, _LOOKUPS_OPTION)
def prepare_scoring_features(spark: SparkSession, options: Namespace) -> None:
    """Export the listing features for scoring as CSV."""
    warehouse = warehouse_from_options(spark, options)
    features.prepare_scoring_features(
        warehouse, period_from_options(options), options.export, options.lookups
    )


@commands.add(warehouse_options, period_options, _LOOKUPS_OPTION, output_options)
def check_lookups(spark: SparkSession, options: Namespace) -> None:
    """Count listings per week with categories missing from the saved lookups, as a signal to retrain."""
    target_means = features.FittedLookups.load(spark, options.lookups).target_means
    categories_df = features.scoring_categories(
        warehouse_from_options(spark, options), period_from_options(options)
    )
    write_or_preview(compute_lookup_coverage(categories_df, target_means), options)


@commands.add(
    warehouse_options,
    period_options,
    _TABLE_OPTION,
    date_option("--through", "last complete load day to merge", required=False),
)
def refresh_outcomes(spark: SparkSession, options: Namespace) -> None:
    """Merge new daily partitions into the outcomes table for the period's listings."""
    warehouse = warehouse_from_options(spark, options)
    outcomes_df = outcome_table.refresh_outcomes(
        warehouse, period_from_options(options), options.table, options.through
    )
    outcomes_df.groupBy("outcome").count().show()


@commands.add(
    option(
        "source",
        "the table being loaded",
        choices=("listing_snapshots", "event_counters", "catalogue"),
    ),
    path("--input", "Parquet files of the delivery"),
    path("--folders", "root of the daily folders"),
)
def load_days(spark: SparkSession, options: Namespace) -> None:
    """Load a batch of Parquet files, overwriting only the daily partitions present in the batch."""
    daily_folders.overwrite_daily_partitions(
        spark.read.schema(TABLES[options.source]).parquet(options.input),
        options.folders,
    )


@commands.add(*_JDBC_QUERY_OPTIONS, _TARGET_OPTION)
def extract_table(spark: SparkSession, options: Namespace) -> None:
    """Write the result of a JDBC query to a table."""
    df = read_query(
        spark,
        _database_from_options(options),
        options.query,
        options.split_on,
        _parse_typed_values(options),
    )
    Table(spark, options.target).replace(df)


@commands.add(*_JDBC_QUERY_OPTIONS, _EXPORT_OPTION)
def export_query(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a CSV export with the result of a JDBC query."""
    database = _database_from_options(options)
    extracts.export_query(
        spark,
        database,
        options.query,
        _parse_typed_values(options),
        options.export,
        options.split_on,
    )


@commands.add(_TABLE_OPTION, _EXPORT_OPTION)
def export_csv(spark: SparkSession, options: Namespace) -> None:
    """Export a stored table as CSV."""
    write_csv(Table(spark, options.table).read(), options.export)


@commands.add(path("--export", "folder of a CSV export"))
def recover_export(spark: SparkSession, options: Namespace) -> None:
    """Restore the last complete export if a job was killed while committing its replacement."""
    Export(spark, options.export).recover()


@commands.add(
    _TABLE_OPTION,
    option("--where", "SQL condition of the rows to delete", required=True),
)
def delete_rows(spark: SparkSession, options: Namespace) -> None:
    """Delete rows matching a SQL predicate from a stored table."""
    Table(spark, options.table).delete_where(options.where)


@commands.add(
    _TABLE_OPTION, option("--rows", "how many rows to show", type=int, default=10)
)
def preview_table(spark: SparkSession, options: Namespace) -> None:
    """Show a few rows of a stored table."""
    Table(spark, options.table).read().show(options.rows, truncate=40)


@commands.add(path("--path", "stored table, CSV export, lookups or model"))
def list_superseded(spark: SparkSession, options: Namespace) -> None:
    """List the directories of superseded versions, which are no longer read."""
    print(
        *VersionLog(spark, options.path).superseded(),
        *Export(spark, options.path).superseded(),
        sep="\n",
    )


def _database_from_options(options: Namespace) -> Database:
    secrets = {name: os.environ[env_var] for name, env_var in options.secret}
    return Database(options.url, dict(options.setting) | secrets, options.connections)


def _parse_typed_values(options: Namespace) -> dict[str, Value]:
    return {
        name: parse(raw_value)
        for type_name, parse in _VALUE_PARSERS.items()
        for name, raw_value in getattr(options, type_name)
    }
