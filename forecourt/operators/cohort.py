"""Build the cohort: snapshots of new listings as of the day after publication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    date_add,
    posexplode,
    sort_array,
    struct,
    unix_date,
)

from forecourt.config import Period
from forecourt.functions.dates import loaded_during, partition_date
from forecourt.operators.keyed import get_max_row_per_key
from forecourt.sources.schemas import LISTING

# Identifies one publication of a listing. Cohort rows with the same key are duplicates.
PUBLICATION_KEY = ["reference", "first_online_date"]


def filter_online(snapshots: DataFrame, period: Period | None = None) -> DataFrame:
    """Return snapshots of online listings, optionally limited to those loaded during ``period``."""
    online_df = snapshots.filter(col("f_status_online"))
    return online_df if period is None else online_df.filter(loaded_during(period))


def filter_new_listings(
    snapshots: DataFrame, period: Period | None, columns: Sequence[str] = LISTING.names
) -> DataFrame:
    """Return online snapshots loaded the day after publication, including duplicates.

    Filters on the load date because ``date_snapshot`` may lag behind it or be null.
    """
    is_day_after_publication = partition_date() == date_add("first_online_date", 1)
    return (
        filter_online(snapshots, period)
        .filter(is_day_after_publication)
        .select(*columns)
    )


def get_publications(cohort: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Deduplicate the cohort to one row per publication, with the requested attributes."""
    return cohort.select(*PUBLICATION_KEY, *attributes).distinct()


def get_first_publications(cohort: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one row per listing, with the requested attributes from its earliest publication."""
    publications = cohort.select(
        "reference", *attributes, (-unix_date("first_online_date")).alias("_earliness")
    )
    return get_max_row_per_key(publications, ["reference"], ["_earliness"]).drop(
        "_earliness"
    )


def sort_cohort(cohort: DataFrame) -> DataFrame:
    """Sort the cohort by snapshot date (nulls last), then by publication key."""
    return cohort.orderBy(asc_nulls_last("date_snapshot"), *PUBLICATION_KEY)


def preview(cohort: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows in cohort order, numbered from 1. Each task emits only its local top N."""
    sort_key = struct(
        col("date_snapshot").isNull(),
        "date_snapshot",
        *PUBLICATION_KEY,
        struct("*").alias("row"),
    )
    top_rows = (
        sort_cohort(cohort)
        .limit(limit)
        .agg(sort_array(collect_list(sort_key)).alias("rows"))
    )
    numbered_df = top_rows.select(posexplode("rows.row").alias("position", "row"))
    return numbered_df.select((col("position") + 1).alias("row_no"), "row.*")
