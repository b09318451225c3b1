"""Build the wide listing table from a cohort and its lookups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forecourt.functions.text import dealer_key
from forecourt.operators.dealers import SPEND_METRICS
from forecourt.operators.joins import Lookup, left_join_lookups, inner_join_lookup
from forecourt.sources.schemas import VEHICLES

DEALER_KEY = "ccl_numero"


def get_distinct_options(
    vehicles: DataFrame, listings: DataFrame | None = None
) -> DataFrame:
    """Return distinct option records, optionally restricted to the vehicles in ``listings``.

    Conflicting records for a vehicle are all kept. Option text for other vehicles is filtered out during the scan.
    """
    if listings is not None:
        vehicle_lookup = Lookup(
            listings.select("vehicle_id").distinct(), ["vehicle_id"]
        ).measured()
        vehicles = inner_join_lookup(vehicle_lookup.sift(vehicles), vehicle_lookup)
    return vehicles.select(*VEHICLES.names).distinct()


@dataclass(frozen=True)
class ListingParts:
    """Inputs to the listing table: the wide ``rows`` and the narrow ``lookups`` to join to them."""

    rows: DataFrame
    lookups: Sequence[Lookup] = ()

    def joined(self) -> DataFrame:
        """Left-join the lookups, leaving nulls where unmatched. Listings fan out per option record and tier."""
        return left_join_lookups(self.rows, *self.lookups).drop(DEALER_KEY)


def build_listing_parts(
    cohort: DataFrame,
    options: DataFrame,
    tiers: DataFrame,
    spend: DataFrame,
    outcomes: DataFrame | None = None,
) -> ListingParts:
    """Bundle the cohort with lookups for options, outcomes (if provided) and dealer subscriptions."""
    lookups = [Lookup(options, ["vehicle_id"], may_flood=True)]
    if outcomes is not None:
        lookups.append(Lookup(outcomes, ["reference"]))
    # Packs are billed, so each dealer with a tier has spend. Joining the two narrow tables first
    # avoids an extra shuffle of the wide rows.
    subscriptions = spend.drop("date_snapshot").join(
        tiers.drop("date_snapshot"), DEALER_KEY, "left"
    )
    lookups.append(
        Lookup(
            subscriptions.select(
                DEALER_KEY, "ccl_type_de_bien", "niveau_pack", *SPEND_METRICS
            ),
            [DEALER_KEY],
        )
    )
    return ListingParts(cohort.withColumn(DEALER_KEY, dealer_key()), lookups)
