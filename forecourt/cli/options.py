"""Subcommand registration and shared command-line options."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from forecourt.config import Marketplace, Period
from forecourt.models.boosting import Boosting
from forecourt.sources.tables import Table
from forecourt.sources.warehouse import CatalogWarehouse, Warehouse

Option = Callable[[ArgumentParser], object]
Handler = Callable[[SparkSession, Namespace], object]


class Commands:
    """A subcommand registry. Each handler's name and docstring become the command's name and help text."""

    def __init__(self) -> None:
        self._declared: list[tuple[Handler, tuple[Option, ...]]] = []

    def add(self, *options: Option) -> Callable[[Handler], Handler]:
        """Register the decorated function as a subcommand with the given options."""

        def register(handler: Handler) -> Handler:
            self._declared.append((handler, options))
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        """Add a subparser for each registered command."""
        for handler, options in self._declared:
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for add_option in options:
                add_option(parser)


def option(flag: str, help_text: str, **settings: Any) -> Option:
    """Define an option or positional argument; ``settings`` are passed to ``add_argument``."""
    return lambda parser: parser.add_argument(flag, help=help_text, **settings)


def path(flag: str, help_text: str) -> Option:
    """Define a required path option."""
    return option(flag, help_text, required=True, metavar="PATH")


def date_option(
    flag: str, help_text: str, required: bool = True, **settings: Any
) -> Option:
    """Define an ISO date option."""
    return option(
        flag,
        help_text,
        required=required,
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        **settings,
    )


def key_value_option(flag: str, help_text: str, required: bool = False) -> Option:
    """Define a repeatable ``NAME=VALUE`` option."""

    def parse_key_value(text: str) -> tuple[str, str]:
        name, separator, value = text.partition("=")
        if not separator:
            raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
        return name, value

    return option(
        flag,
        help_text,
        type=parse_key_value,
        action="append",
        default=[],
        required=required,
        metavar="NAME=VALUE",
    )


def market_options(parser: ArgumentParser) -> None:
    """Add options for the marketplace-specific values in the input tables."""
    parser.add_argument(
        "--site-label",
        default=Marketplace.site_label,
        help="this marketplace in the contracts",
    )
    parser.add_argument(
        "--excluded-sources",
        nargs="*",
        default=Marketplace.excluded_sources,
        help="event sources to ignore",
    )
    parser.add_argument(
        "--add-on-families",
        nargs="*",
        default=Marketplace.add_on_families,
        help="billed add-on product families",
    )


def marketplace_from_options(options: Namespace) -> Marketplace:
    """Build the marketplace config from the parsed :func:`market_options`."""
    return Marketplace(
        options.site_label,
        tuple(options.excluded_sources),
        tuple(options.add_on_families),
    )


def warehouse_options(parser: ArgumentParser) -> None:
    """Add options for the input table location and the marketplace."""
    location_group = parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument(
        "--data", metavar="PATH", help="folder that holds <table>.parquet"
    )
    location_group.add_argument(
        "--database", help="catalog database that holds the tables"
    )
    market_options(parser)


def warehouse_from_options(spark: SparkSession, options: Namespace) -> Warehouse:
    """Build a warehouse from the parsed :func:`warehouse_options`."""
    if options.database:
        return CatalogWarehouse(
            spark, options.database, marketplace_from_options(options)
        )
    return Warehouse(spark, options.data, marketplace_from_options(options))


def period_options(parser: ArgumentParser) -> None:
    """Add options for the range of load dates to process."""
    date_option("--start", "first load day")(parser)
    date_option("--end", "last load day, included")(parser)


def period_from_options(options: Namespace) -> Period:
    """Build a period from the parsed :func:`period_options`."""
    return Period(options.start, options.end)


def boosting_options(parser: ArgumentParser) -> None:
    """Add options for the gradient boosting hyperparameters."""
    parser.add_argument(
        "--rounds",
        type=int,
        default=Boosting.rounds,
        help="boosting rounds (default %(default)s)",
    )
    parser.add_argument(
        "--max-depth", type=int, default=Boosting.max_depth, help="default %(default)s"
    )
    parser.add_argument(
        "--learning-rate",
        type=float,
        default=Boosting.learning_rate,
        help="default %(default)s",
    )
    parser.add_argument(
        "--min-leaf-rows",
        type=int,
        help="default 20, or a tenth of the examples if that is less",
    )


def boosting_from_options(options: Namespace) -> Boosting:
    """Build the boosting config from the parsed :func:`boosting_options`."""
    return Boosting(
        options.rounds, options.max_depth, options.learning_rate, options.min_leaf_rows
    )


def output_options(parser: ArgumentParser) -> None:
    """Add options for writing or previewing a result."""
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="table to store the result in; by default it is previewed",
    )
    parser.add_argument(
        "--rows", type=int, default=10, help="rows in the preview (default %(default)s)"
    )


def write_or_preview(df: DataFrame, options: Namespace) -> None:
    """Write ``df`` to a table or preview it, according to the parsed :func:`output_options`."""
    if options.output:
        Table(df.sparkSession, options.output).replace(df)
    else:
        df.show(options.rows, truncate=40)
