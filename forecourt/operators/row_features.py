"""Row-level listing features. None of these transformations requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from forecourt.functions.dates import vehicle_age_days, warranty_days
from forecourt.functions.options import has_options, normalise_options
from forecourt.functions.text import lower_case, motor_type, zip_prefix

LISTING_DATES = (
    "date_snapshot",
    "constructor_warranty_end_date",
    "vehicle_first_circulation_date",
)


def lowercase_text(df: DataFrame, keep: Sequence[str] = ("reference",)) -> DataFrame:
    """Lowercase all string columns except the identifiers in ``keep``."""
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keep
    ]
    return df.withColumns({name: lower_case(name) for name in string_columns})


def with_text_codes(listings: DataFrame) -> DataFrame:
    """Add ``zip_prefix`` (the postcode area) and ``motor_type``."""
    return listings.withColumns(
        {
            "zip_prefix": zip_prefix(col("zip_code")),
            "motor_type": motor_type(col("vehicle_motorization")),
        }
    )


def with_option_flag(df: DataFrame) -> DataFrame:
    """Normalise ``options`` and add ``has_options``."""
    options = col("options")
    return df.withColumn("has_options", has_options(options)).withColumn(
        "options", normalise_options(options)
    )


def with_parsed_dates(listings: DataFrame) -> DataFrame:
    """Add a date-typed copy of each listing date column, suffixed ``_date``, converting strings and timestamps."""
    return listings.withColumns(
        {f"{name}_date": to_date(name) for name in LISTING_DATES}
    )


def with_day_differences(listings: DataFrame) -> DataFrame:
    """Add ``diff_warranty`` (remaining warranty days) and ``diff_circulation`` (vehicle age in days)."""
    snapshot, warranty_end, first_circulation = map(to_date, LISTING_DATES)
    return listings.withColumns(
        {
            "diff_warranty": warranty_days(warranty_end, snapshot),
            "diff_circulation": vehicle_age_days(
                snapshot, first_circulation, col("vehicle_year")
            ),
        }
    )
