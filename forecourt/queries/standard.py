"""Default settings, helpers and SQL fragments shared by the queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from forecourt.config import Period
from forecourt.sources.scratch import scratch_path
from forecourt.sources.tables import Table

TRAINING_PERIOD = Period.of("2023-11-01", "2024-05-16")
SCORING_PERIOD = Period.of("2024-05-17", "2024-08-02")

LOAD_DAY_SQL = "make_date(year::INT, month::INT, day::INT)"


def write_and_reload(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back."""
    return Table(df.sparkSession, scratch_path(df.sparkSession, name)).replace(df)


def loaded_during_sql(period: Period) -> str:
    """Build a SQL predicate matching rows loaded during ``period``."""
    return f"{LOAD_DAY_SQL} BETWEEN DATE '{period.start}' AND DATE '{period.end}'"


def list_sql(values: Iterable[str]) -> str:
    """Format strings as a SQL list literal, escaping single quotes."""
    return (
        "[" + ", ".join("'" + value.replace("'", "''") + "'" for value in values) + "]"
    )
