"""A calendar of marketplace snapshot dates, used to find the dates that a contract covers."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from forecourt.config import Period
from forecourt.operators.cohort import filter_online


@dataclass(frozen=True)
class Calendar:
    """Snapshot dates in ascending order, as days since the Unix epoch. Missed loads leave gaps.

    Its size depends only on the time span, not the data volume, so it is inlined into expressions as
    literals. Mapping a date range onto it then needs neither a range join nor one row per day.
    """

    days: tuple[int, ...]

    @classmethod
    def of_snapshots(cls, snapshots: DataFrame, period: Period) -> Calendar:
        """Build a calendar from the distinct snapshot dates of listings online during ``period``."""
        days = (
            filter_online(snapshots, period)
            .agg(collect_set(unix_date("date_snapshot")))
            .first()[0]
        )
        return cls(tuple(sorted(days)))

    def date_at(self, position: Column | str) -> Column:
        """Return the date at a zero-based position."""
        # Spark constant-folds the JSON literal, which is faster than one expression per day.
        days = from_json(lit(json.dumps(self.days)), "array<int>")
        return date_from_unix_date(get(days, position))

    def spans(self, day: Column) -> Column:
        """Check whether a date is within the calendar's bounds, inclusive. Supports predicate pushdown."""
        return day.between(self.date_at(lit(0)), self.date_at(lit(len(self.days) - 1)))

    def place(self, df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Map an inclusive date range to calendar positions, adding ``first_position`` and ``last_position``.

        Drops rows that cover no calendar date, including reversed ranges and ranges with a null bound.
        """
        valid_df = df.filter(col(start_col) <= col(end_col))
        indexed_df = valid_df.withColumns(
            {
                "first_position": self._days_before(unix_date(start_col)),
                "last_position": self._days_before(unix_date(end_col) + 1) - 1,
            }
        )
        return indexed_df.filter(col("first_position") <= col("last_position"))

    def expand(self, indexed_df: DataFrame) -> DataFrame:
        """Explode the output of :meth:`place` into one row per covered ``date_snapshot``."""
        exploded_df = indexed_df.withColumn(
            "_position", explode(sequence("first_position", "last_position"))
        )
        return exploded_df.withColumn("date_snapshot", self.date_at("_position")).drop(
            "_position"
        )

    def _days_before(self, day: Column) -> Column:
        """Count the calendar's dates before ``day``, using binary search over runs of consecutive dates."""
        days = self.days
        run_starts = [
            position
            for position in range(1, len(days))
            if days[position] > days[position - 1] + 1
        ]

        def search(bounds: list[int]) -> Column:
            if len(bounds) == 2:
                start, stop = bounds
                return least(
                    greatest(day - (days[start] - start), lit(start)), lit(stop)
                )
            middle = len(bounds) // 2
            return when(
                day < days[bounds[middle]], search(bounds[: middle + 1])
            ).otherwise(search(bounds[middle:]))

        return search([0, *run_starts, len(days)]) if days else lit(0)
