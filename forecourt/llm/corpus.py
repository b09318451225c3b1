"""Input schema and edge-case handling shared by all corpus operators.

A document table has an integer ``doc_id`` column and a ``text`` column.

- Null text is treated as empty. Very long texts are processed in full, each by a single task.
- Null ids are valid and sort last.
- Ids need not be unique. Every row is a separate document, including *duplicate rows*, and ties on the id
  are broken by storage position.
- The only other columns read are ``source`` and ``lang``, if present and documented by the operator. Extra
  columns never collide with an operator's internal columns. Filters pass them through, and reports omit them.

Internally, a document is identified by its ``row`` key: its id followed by its position in the Parquet
files. The key is unique, so joins on it cannot be skewed, and it can be computed without reading the text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, translate

from forecourt.operators.joins import Lookup
from forecourt.sources.scratch import with_row_positions


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select each document's ``row`` key and ``text``, plus any named ``extra_columns``."""
    return _with_row_key(
        docs.select("doc_id", text_or_empty().alias("text"), *extra_columns)
    )


def select_keyed_records(docs: DataFrame) -> DataFrame:
    """Select each document's ``row`` key and ``text``, plus all original columns as a ``record`` struct."""
    records = _with_row_key(docs.select("doc_id", struct("*").alias("record")))
    return records.withColumn("text", text_or_empty("record.text"))


def join_on_row_key(texts: DataFrame, annotations_df: DataFrame, how: str) -> DataFrame:
    """Join ``texts`` to ``annotations_df``, which must have at most one row per row key.

    The size of the annotations is measured first. If they are small enough to broadcast, the texts are not
    shuffled; otherwise a sort-merge join shuffles them once.
    """
    lookup = Lookup(annotations_df, ["row"]).measured()
    return texts.join(
        lookup.table.hint("broadcast" if lookup.is_small else "merge"), "row", how
    )


def drop_rejected_rows(records: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the ``records`` whose row key is in ``rejected`` and return the rest with their original columns."""
    return join_on_row_key(records, rejected.select("row"), "left_anti").select(
        "record.*"
    )


def _with_row_key(df: DataFrame) -> DataFrame:
    doc_id = col("doc_id").cast("long")
    row_key = struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), "file", "place"
    )
    return with_row_positions(df, "documents").select(
        row_key.alias("row"), *df.columns[1:]
    )
