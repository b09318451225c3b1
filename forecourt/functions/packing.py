"""Encoding of a counter report as a decimal sort key, ordered by event date, load date and running total.

Spark uses sort-based aggregation for the ``max`` of a struct but hash aggregation for a decimal, which
halves the runtime on the largest table. Each of the three fields gets enough digits for any positive or
negative value, so they can be decoded losslessly by rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, unix_date

_TOTAL_DIGITS, _DATE_DIGITS = 20, 8


def pack_report(
    event_date: Column, partition_date: Column, running_total: Column
) -> Column:
    """Pack the three values into a single decimal. All inputs must be non-null."""
    packed_dates = unix_date(event_date).cast("long") * 10**_DATE_DIGITS + unix_date(
        partition_date
    )
    return (
        packed_dates.cast(f"decimal({2 * _DATE_DIGITS - 1},0)")
        * Decimal(10**_TOTAL_DIGITS)
        + running_total
    )


def unpack_total(report: Column) -> Column:
    """Extract the running total from a packed report."""
    return (report - F.round(report, -_TOTAL_DIGITS)).cast("long")


def unpack_dates(report: Column) -> tuple[Column, Column]:
    """Extract the event date and load date from a packed report."""
    packed_dates = (
        F.round(report, -_TOTAL_DIGITS) / Decimal(10**_TOTAL_DIGITS)
    ).cast("long")
    event_part = F.round(packed_dates, -_DATE_DIGITS)
    event_epoch_day = event_part / 10**_DATE_DIGITS
    load_epoch_day = packed_dates - event_part
    return date_from_unix_date(event_epoch_day.cast("int")), date_from_unix_date(
        load_epoch_day.cast("int")
    )
