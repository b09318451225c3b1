"""Helpers for building test input rows. Unspecified columns are null or use a neutral default."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt import Period
from forecourt.sources.schemas import TABLES

DAY_ZERO = date(2024, 1, 10)


def day(offset: int | None) -> date | None:
    """Return the date ``offset`` days from ``DAY_ZERO``, an arbitrary date within the training period."""
    return None if offset is None else DAY_ZERO + timedelta(days=offset)


def days(start_offset: int, end_offset: int) -> Period:
    return Period(day(start_offset), day(end_offset))


def load_date_partition(offset: int) -> dict[str, str]:
    return dict(zip(("year", "month", "day"), day(offset).isoformat().split("-")))


def money(amount: float | str | None) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def snapshot(
    reference: str, on: int = 0, published: int | None = -1, **columns: object
) -> dict:
    """Build a snapshot of an online listing loaded on day ``on``. Defaults to its cohort row on day 0."""
    row = {
        "reference": reference,
        "date_snapshot": day(on),
        "first_online_date": day(published),
    }
    return row | {"f_status_online": True} | load_date_partition(on) | columns


def make_counter_row(
    reference: str | None,
    on: int | None,
    total: int | None,
    loaded: int | None = None,
    **columns: object,
) -> dict:
    """Build a phone-click counter row that passes the quality filters. The load date defaults to the event date."""
    row = {
        "classified_ref": reference,
        "date_snapshot": day(on),
        "nb_occurence_total": total,
    }
    dimensions = {
        "event_type": "PHONE_CLICKED",
        "event_page": "DETAIL",
        "event_source": "site:web",
    }
    return (
        row
        | dimensions
        | {"completion_quality": "0"}
        | load_date_partition((on or 0) if loaded is None else loaded)
        | columns
    )


def make_contract_row(
    dealer_id: str,
    product_id: int | None,
    start: int | None,
    end: int | None,
    price: object = None,
    **columns: object,
) -> dict:
    """Build an active contract line for cars."""
    row = {
        "ccl_numero": dealer_id,
        "pk_produit_id": product_id,
        "commande_prix_total": money(price),
    }
    period = {"commande_date_de_debut": day(start), "commande_date_de_fin": day(end)}
    return (
        row
        | period
        | {"ccl_type_de_bien": "AUTO", "commande_site_label": "main"}
        | columns
    )


def make_item_row(
    put_id: int,
    reference: str | None,
    on: int,
    value: str | None = "1.5",
    model: str | None = "m",
) -> dict:
    put_at = datetime.combine(day(on), datetime.min.time())
    return {
        "put_id": put_id,
        "reference": reference,
        "put_at": put_at,
        "model_name": model,
        "item_value": value,
    }


VEHICLE_VERSION = {
    "vehicle_make": "Kavrix",
    "vehicle_model": "T9",
    "vehicle_commercial_name": "I",
    "vehicle_version": "a",
}
CATALOGUE_NAMES = dict(
    zip(
        ("r_make", "r_model", "r_commercial_model", "v_label"), VEHICLE_VERSION.values()
    )
)

PACK_5, PACK_8, FULL_STOCK, SHOWCASE, UNNAMED_PACK, PER_AD, DELIVERY, COURSE = range(
    1, 9
)

PRODUCTS = [
    dict(zip(TABLES["products"].names, values))
    for values in (
        (PACK_5, "Pack 5 annonces", None, "Pack Annonces"),
        (PACK_8, "Pack 8 annonces", None, "Pack Annonces"),
        (FULL_STOCK, "FULL STOCK", None, "Tarif"),
        (SHOWCASE, "Vitrine nationale", "OR", "Vitrine"),
        (UNNAMED_PACK, None, None, "PAI"),
        (PER_AD, "Annonce à l'unité", None, "Tarif Petits Prix"),
        (DELIVERY, "Remise à domicile", None, "Livraison"),
        (COURSE, "Atelier vendeur", None, "Formation"),
    )
]

WORD_TAGS = [
    {"word": word, "lang": lang, "pos_tag": pos_tag}
    for lang, pos_tag, words in (
        ("fr", "ADJ", "clair mat profond vif orange"),
        ("fr", "NOUN", "acier toit nuit or orange"),
        ("fr", "CCONJ", "et"),
        ("en", "ADJ", "dark shiny light orange"),
        ("en", "NOUN", "steel roof light"),
        ("en", "CCONJ", "and or"),
        ("de", "ADJ", "dunkel hell"),
        ("de", "NOUN", "stahl"),
    )
    for word in words.split()
]


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame using the declared schema of an input table."""
    return spark.createDataFrame(to_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables with no rows provided are written empty."""
    for table_name in TABLES:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
