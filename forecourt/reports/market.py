"""Market-level reports: daily stock, listing reach and vehicle value retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
    xxhash64,
)

from forecourt.config import Period
from forecourt.functions.missing import all_not_null
from forecourt.operators.catalogue import (
    VERSION_KEY_COLUMNS,
    with_price_at_registration,
)
from forecourt.operators.cohort import (
    PUBLICATION_KEY,
    filter_new_listings,
    filter_online,
    get_publications,
)
from forecourt.operators.events import select_valid_events, with_metric_names
from forecourt.operators.row_features import lowercase_text
from forecourt.operators.trim_index import TRIM_GROUP, estimate_asking_index
from forecourt.sources.schemas import LISTING_SNAPSHOTS
from forecourt.sources.warehouse import Warehouse

# Query for run_query, parameterised by start_date and end_date. Year, month and day are compared
# separately, because only those predicates can be pushed down to the Parquet statistics.
ONLINE_STOCK_QUERY = """
SELECT make_date(int(year), int(month), int(day)) AS partition_date, customer_type,
    count(*) AS n_rows, count(DISTINCT reference) AS n_listings
FROM listing_snapshots
WHERE f_status_online
    AND (year > date_format(:start_date, 'yyyy') OR year = date_format(:start_date, 'yyyy')
        AND (month > date_format(:start_date, 'MM') OR month = date_format(:start_date, 'MM')
            AND day >= date_format(:start_date, 'dd')))
    AND (year < date_format(:end_date, 'yyyy') OR year = date_format(:end_date, 'yyyy')
        AND (month < date_format(:end_date, 'MM') OR month = date_format(:end_date, 'MM')
            AND day <= date_format(:end_date, 'dd')))
GROUP BY ALL
"""


def snapshot_calendar(warehouse: Warehouse, period: Period) -> DataFrame:
    """Count online listings for every day of the period; ``is_gap`` flags missing loads."""
    daily_stock = (
        filter_online(warehouse["listing_snapshots"], period)
        .filter(col("date_snapshot").isNotNull())
        .groupBy(col("date_snapshot").alias("calendar_date"))
        .agg(count_distinct("reference").alias("n_listings"))
    )
    offsets = warehouse.spark.range((period.end - period.start).days + 1)
    date_spine = offsets.select(
        date_add(lit(period.start), col("id").cast("int")).alias("calendar_date")
    )
    return (
        date_spine.join(daily_stock, "calendar_date", "full")
        .fillna(0)
        .withColumn("is_gap", col("n_listings") == 0)
    )


def listing_reach(warehouse: Warehouse, precision_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct listings shown, viewed and contacted, per month and overall (``all``).

    Each month uses a HyperLogLog sketch, with a standard error under 1% by default. The sketches are
    merged for the overall count, so listing IDs are never shuffled.
    """
    events = select_valid_events(warehouse["event_counters"], warehouse.market)
    non_null_events = events.filter(all_not_null("classified_ref", "event_date"))
    monthly_sketches = non_null_events.groupBy(
        "metric", trunc("event_date", "month").alias("month")
    ).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("classified_ref"), precision_bits).alias("sketch"),
    )
    return (
        with_metric_names(monthly_sketches)
        .withColumn(
            "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("metric", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_listings"),
        )
    )


def asking_price_index(warehouse: Warehouse) -> DataFrame:
    """Estimate the trim index from the asking prices of all online listing snapshots."""
    return estimate_asking_index(
        lowercase_text(
            filter_online(warehouse["listing_snapshots"]).select(*TRIM_GROUP, "price")
        )
    )


def retained_value(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compute each publication's price as a share of the list price at the vehicle's first registration."""
    cohort = filter_new_listings(
        warehouse["listing_snapshots"], period, LISTING_SNAPSHOTS.names
    )
    listings = get_publications(
        cohort,
        [
            *VERSION_KEY_COLUMNS,
            "date_snapshot",
            "vehicle_first_circulation_date",
            "price",
        ],
    )
    priced_listings = with_price_at_registration(listings, warehouse["catalogue"])
    retained_share = when(col("v_specs_price") > 0, col("price") / col("v_specs_price"))
    return priced_listings.select(
        *PUBLICATION_KEY,
        "v_version_id",
        "v_specs_price",
        retained_share.alias("retained_share"),
    )
