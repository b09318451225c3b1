"""Load date filters, outcome windows and date differences."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, datediff, make_date

from forecourt.config import HORIZON_DAYS, Period

DAYS_PER_YEAR = 365


def partition_date() -> Column:
    """Build the load date from the ``year``, ``month`` and ``day`` partition columns."""
    return make_date(*(col(name).cast("int") for name in ("year", "month", "day")))


def loaded_on_or_after(start_date: date) -> Column:
    """Return whether a row was loaded on or after ``start_date``.

    The three partition columns (zero-padded strings or integers) are compared individually. Unlike a filter
    on ``partition_date()``, this allows predicate pushdown to Parquet statistics, metastores and databases.
    """
    year, month, day = start_date.isoformat().split("-")
    month_day_filter = (col("month") > month) | (
        (col("month") == month) & (col("day") >= day)
    )
    return (col("year") > year) | ((col("year") == year) & month_day_filter)


def loaded_on_or_before(end_date: date) -> Column:
    """Return whether a row was loaded on or before ``end_date``; see :func:`loaded_on_or_after`."""
    year, month, day = end_date.isoformat().split("-")
    month_day_filter = (col("month") < month) | (
        (col("month") == month) & (col("day") <= day)
    )
    return (col("year") < year) | ((col("year") == year) & month_day_filter)


def loaded_during(period: Period) -> Column:
    """Return whether a row's load date falls within ``period``."""
    return loaded_on_or_after(period.start) & loaded_on_or_before(period.end)


def within_horizon(
    date_col: Column, start_date: Column, days: int = HORIZON_DAYS
) -> Column:
    """Return whether ``date_col`` is in ``[start_date, start_date + days]``, or null if either date is null."""
    return date_col.between(start_date, date_add(start_date, days))


def warranty_days(warranty_end: Column, snapshot: Column) -> Column:
    """Return the warranty days remaining on the snapshot date; negative if the warranty has expired."""
    return datediff(warranty_end, snapshot)


def vehicle_age_days(
    snapshot: Column, first_circulation: Column, vehicle_year: Column
) -> Column:
    """Return the days since first registration, falling back to 365 days per year since the model year."""
    model_age_days = (F.year(snapshot) - vehicle_year.cast("long")) * DAYS_PER_YEAR
    return coalesce(
        datediff(snapshot, first_circulation), model_age_days.try_cast("int")
    )
