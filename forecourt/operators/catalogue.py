"""Join listings to the vehicle catalogue to look up each version's original list price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, least, max_by, struct, when

from forecourt.functions.dates import partition_date
from forecourt.functions.missing import nan_to_null
from forecourt.operators.joins import Lookup, left_join_lookups

# Maps the catalogue columns that identify a vehicle version to their listing equivalents.
_CATALOGUE_TO_LISTING_COLUMNS = {
    "r_make": "vehicle_make",
    "r_model": "vehicle_model",
    "r_commercial_model": "vehicle_commercial_name",
    "v_label": "vehicle_version",
}
VERSION_KEY_COLUMNS = list(_CATALOGUE_TO_LISTING_COLUMNS.values())


def get_latest_versions(catalogue: DataFrame) -> DataFrame:
    """Return the last loaded ``v_version_id`` and ``v_specs_price`` per version key, breaking ties by highest id."""
    return (
        _clean_entries(catalogue)
        .groupBy(*VERSION_KEY_COLUMNS)
        .agg(*_latest_entry_columns())
    )


def with_list_price(listings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the latest catalogue id and list price of each listing's version, without dropping or duplicating rows."""
    return left_join_lookups(
        listings, Lookup(get_latest_versions(catalogue), VERSION_KEY_COLUMNS)
    )


def with_price_at_registration(listings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the catalogue entry valid at first registration, using a point-in-time join as of the snapshot date.

    ``listings`` must be distinct. An entry with a null end date is still valid.
    """
    registration_date = col("vehicle_first_circulation_date")
    is_valid = registration_date.between(
        col("v_start_date"), coalesce("v_end_date", registration_date)
    )
    snapshot_date = col("date_snapshot")
    is_known = (col("known_from") <= snapshot_date) & (
        snapshot_date <= coalesce("known_until", snapshot_date)
    )
    candidates = left_join_lookups(
        listings,
        Lookup(
            build_entry_history(catalogue), VERSION_KEY_COLUMNS, is_valid & is_known
        ),
    )
    # Entries in the latest load all tie at the snapshot date. Older entries rank by when they were removed.
    dated_df = candidates.withColumn("loaded_on", least("listed_until", snapshot_date))
    return dated_df.groupBy(*listings.columns).agg(*_latest_entry_columns())


def build_entry_history(catalogue: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per run of a version's consecutive loads where an entry is unchanged.

    ``known_from`` is the run's first load, and ``listed_until`` is the day before the load that ended it. The row
    is the entry's latest state through ``known_until``. Open-ended bounds are null. A listing therefore matches
    each entry once, however often it was loaded. Each window partition has at most one row per load date.
    """
    entries = _clean_entries(catalogue).distinct()
    next_load = lead("loaded_on").over(
        Window.partitionBy(*VERSION_KEY_COLUMNS).orderBy("loaded_on")
    )
    loads = (
        entries.select(*VERSION_KEY_COLUMNS, "loaded_on")
        .distinct()
        .withColumn("next_load", next_load)
    )

    entry_key = [*VERSION_KEY_COLUMNS, "v_version_id", "v_start_date", "v_end_date"]
    load_window = Window.partitionBy(*entry_key).orderBy("loaded_on")
    is_consecutive = lag("next_load").over(load_window).eqNullSafe(col("loaded_on"))
    is_unchanged = is_consecutive & lag("v_specs_price").over(load_window).eqNullSafe(
        col("v_specs_price")
    )
    runs = (
        left_join_lookups(entries, Lookup(loads, [*VERSION_KEY_COLUMNS, "loaded_on"]))
        .withColumn("opens_run", ~is_unchanged)
        .withColumn(
            "known_from",
            F.max(when(col("opens_run"), col("loaded_on"))).over(load_window),
        )
        .groupBy(*entry_key, "known_from", "v_specs_price")
        .agg((max_by("next_load", "loaded_on") - 1).alias("listed_until"))
    )
    replaced_on = lead("known_from").over(
        Window.partitionBy(*entry_key).orderBy("known_from", "v_specs_price")
    )
    return runs.withColumn("known_until", replaced_on - 1)


def _clean_entries(catalogue: DataFrame) -> DataFrame:
    cleaned_df = catalogue.withColumns(
        {
            "loaded_on": partition_date(),
            "v_specs_price": nan_to_null(col("v_specs_price")),
        }
    )
    return cleaned_df.drop("year", "month", "day").withColumnsRenamed(
        _CATALOGUE_TO_LISTING_COLUMNS
    )


def _latest_entry_columns() -> list[Column]:
    latest_entry = F.max(struct("loaded_on", "v_version_id", "v_specs_price"))
    return [
        latest_entry[name].alias(name) for name in ("v_version_id", "v_specs_price")
    ]
