"""Command-line interface with one subcommand per job."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from forecourt.cli import data, reporting, streams
from forecourt.session import build_session
