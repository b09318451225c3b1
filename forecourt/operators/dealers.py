"""Dealer subscriptions: tiers, purchased ad slots and spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count_if, min_by, when

from forecourt.config import Marketplace
from forecourt.operators.calendar import Calendar
from forecourt.operators.joins import Lookup, left_join_lookups
from forecourt.operators.keyed import get_top_rows_with_ties
from forecourt.session import get_shuffle_partitions

# Product families. Packs have a tier; packs and pay-per-ad lines together form a dealer's base plan.
PACK_FAMILIES = ("Pack Annonces", "PAI", "Tarif", "Pack Petits Prix", "Vitrine")
PAY_PER_AD_FAMILY = "Tarif Petits Prix"
BASE_FAMILIES = (*PACK_FAMILIES, PAY_PER_AD_FAMILY)

# Closing reasons for contract lines that never took effect.
CANCELLED_REASONS = ("Annulation de commande", "Annulation de la commande", "Erreur")

# Product labels grouped by tier. An unlisted label is used as its own tier.
TIER_LABELS = {
    "MOTO": ("FULL STOCK",),
    "FAI": (
        "Forfait 7 annonces Internet",
        "Forfait 20 annonces Internet",
        "Forfait 50 annonces Internet",
        "Forfait supérieur à 50 annonces Internet",
    ),
    "FA": (
        "Forfait 2 annonces",
        "Pack 2 annonces",
        "Pack 5 annonces",
        "Pack 8 annonces",
    ),
    "PETITS PRIX": ("Tarif Petits Prix",),
}

START = "commande_date_de_debut"
END = "commande_date_de_fin"
SPEND_METRICS = [
    "nb_place_parking",
    "selection_pack",
    "total_price",
    "total_price_hors_option",
]

# Input columns for the spend metrics, and how each is aggregated across concurrently active lines.
_SPEND_AGGREGATIONS = {
    "plan_slots": F.max,
    "single_ads": F.sum,
    "has_pack": F.max,
    "price": F.sum,
    "base_price": F.sum,
}


def is_cancelled() -> Column:
    """Return whether a contract line was cancelled, or null if it has no closing reason."""
    return col("commande_motif_de_fermeture").isin(*CANCELLED_REASONS)


def get_uncancelled_lines(
    contracts: DataFrame, products: DataFrame, site_label: str, families: Sequence[str]
) -> DataFrame:
    """Return the site's uncancelled lines in the given product families, joined to their products."""
    uncancelled = contracts.filter(
        (col("commande_site_label") == site_label) & ~is_cancelled().eqNullSafe(True)
    )
    return left_join_lookups(uncancelled, Lookup(products, ["pk_produit_id"])).filter(
        col("product_famille_de_produit").isin(*families)
    )


def billed_lines(
    contracts: DataFrame, products: DataFrame, market: Marketplace
) -> DataFrame:
    """Return the uncancelled lines that dealers are billed for: base plans and add-ons."""
    return get_uncancelled_lines(
        contracts,
        products,
        market.site_label,
        (*BASE_FAMILIES, *market.add_on_families),
    )


def pack_lines(
    contracts: DataFrame, products: DataFrame, market: Marketplace
) -> DataFrame:
    """Return the uncancelled pack lines with their tier in ``niveau_pack``."""
    product_label = coalesce("produit_type_vitrine", "produit_nom")
    label = when(col("ccl_type_de_bien") == "MOTO", "Pack MOTO").otherwise(
        product_label
    )
    return get_uncancelled_lines(
        contracts, products, market.site_label, PACK_FAMILIES
    ).withColumn("niveau_pack", tier_of(label))


def tier_of(label: Column) -> Column:
    """Map a product label to its tier."""
    return coalesce(
        *(when(label.isin(*labels), tier) for tier, labels in TIER_LABELS.items()),
        label,
    )


def first_day_tiers(packs: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each dealer's distinct goods types and tiers on its first calendar day with a pack.

    Any line active on the dealer's first day has that same first calendar day, so lines do not need to
    be exploded into daily rows.
    """
    by_tier = calendar.place(packs, START, END).groupBy(
        "ccl_numero", "ccl_type_de_bien", "niveau_pack"
    )
    tier_starts = by_tier.agg(
        calendar.date_at(F.min("first_position")).alias("date_snapshot")
    )
    earliest_tiers = get_top_rows_with_ties(
        tier_starts, ["ccl_numero"], asc("date_snapshot")
    )
    return earliest_tiers.select(
        "ccl_numero", "date_snapshot", "ccl_type_de_bien", "niveau_pack"
    )


def first_day_spend(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each dealer's slots, pack flag and spend on its first billed calendar day."""
    amounts_by_start = _aggregate_amounts(
        calendar.place(_with_line_amounts(lines), START, END), "first_position"
    )
    first_day_amounts = amounts_by_start.groupBy("ccl_numero").agg(
        calendar.date_at(F.min("first_position")).alias("date_snapshot"),
        *(
            min_by(amount, "first_position").alias(amount)
            for amount in _SPEND_AGGREGATIONS
        ),
    )
    return _select_spend_metrics(first_day_amounts)


def daily_spend(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each dealer's slots, pack flag and spend for every billed calendar day.

    Lines with the same first and last day are pre-aggregated, so the calendar length bounds the row count of
    even the largest dealer. Each dealer is then exploded within one task, so daily rows are never shuffled.
    """
    intervals = _aggregate_amounts(
        calendar.place(_with_line_amounts(lines), START, END),
        "first_position",
        "last_position",
    )
    # Without an explicit count, Spark would coalesce these small partitions just before they grow a hundredfold.
    by_dealer = intervals.repartition(
        get_shuffle_partitions(intervals.sparkSession), "ccl_numero"
    )
    return _select_spend_metrics(
        _aggregate_amounts(calendar.expand(by_dealer), "date_snapshot")
    )


def tier_history(packs: DataFrame, calendar: Calendar) -> DataFrame:
    """Return contiguous periods per dealer and tier. Calendar gaps neither split a period nor add to its length."""
    tier_keys = ["ccl_numero", "niveau_pack"]
    # Keep the longest line per start day so each window partition has at most one row per calendar day.
    intervals = (
        calendar.place(packs, START, END)
        .groupBy(*tier_keys, "first_position")
        .agg(F.max("last_position").alias("last_position"))
    )
    tier_window = Window.partitionBy(*tier_keys).orderBy("first_position")
    previous_max_end = F.max("last_position").over(
        tier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = (
        intervals.withColumn(
            "follows_lapse", col("first_position") > previous_max_end + 1
        )
        .withColumn("run", count_if("follows_lapse").over(tier_window))
        .groupBy(*tier_keys, "run")
        .agg(
            F.min("first_position").alias("first"), F.max("last_position").alias("last")
        )
    )
    return periods.select(
        *tier_keys,
        calendar.date_at("first").alias("first_day"),
        calendar.date_at("last").alias("last_day"),
        (col("last") - col("first") + 1).cast("long").alias("n_days"),
        (col("last") == len(calendar.days) - 1).alias("is_current"),
    )


def _with_line_amounts(lines: DataFrame) -> DataFrame:
    """Add each line's contribution to its dealer's spend metrics. Prices are not prorated."""
    family = col("product_famille_de_produit")
    price = col("commande_prix_total")
    return lines.withColumns(
        {
            "plan_slots": col("commande_volume_forfait"),
            "single_ads": when(
                family == PAY_PER_AD_FAMILY, col("commande_quantity")
            ).otherwise(0),
            "has_pack": family.isin(*PACK_FAMILIES),
            "price": price,
            "base_price": when(family.isin(*BASE_FAMILIES), price),
        }
    )


def _aggregate_amounts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy("ccl_numero", *keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in _SPEND_AGGREGATIONS.items())
    )


def _select_spend_metrics(dealer_days: DataFrame) -> DataFrame:
    slots = when(col("plan_slots") > 0, col("plan_slots")).otherwise(col("single_ads"))
    return dealer_days.select(
        "ccl_numero",
        "date_snapshot",
        slots.alias("nb_place_parking"),
        col("has_pack").cast("int").alias("selection_pack"),
        col("price").cast("decimal(28,2)").alias("total_price"),
        col("base_price").cast("decimal(28,2)").alias("total_price_hors_option"),
    )
