"""Deduplicate rows across micro-batches with no time limit.

Without a watermark, ``dropDuplicates`` would keep every row it has seen in executor state and shuffle all
copies of a row to one task. Instead, seen rows are stored in a ledger: a Parquet dataset partitioned by
month, from which each batch reads only the dates it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, lit, trunc

from forecourt.operators.spreading import repartition_by_key
from forecourt.sources.files import Folder


def deduplicate_across_batches(
    df: DataFrame, date_column: str, ledger_path: str, batch_id: int
) -> DataFrame:
    """Return the distinct rows of ``df`` not seen in an earlier batch, and append them to the ledger.

    ``date_column`` must name a non-null date column. Only missing rows are appended, and the result is read back
    from the ledger, so retries are idempotent: they complete any partial write and return the same rows.
    """
    dates = sorted(df.agg(collect_set(date_column)).first()[0])
    if not dates:
        return df
    partitions = [
        Folder(df.sparkSession, f"{ledger_path}/month={month}")
        for month in {date.replace(day=1) for date in dates}
    ]
    for partition in partitions:
        partition.create()
    batch_column = lit(batch_id).cast("long")

    def read_ledger() -> DataFrame:
        reader = df.sparkSession.read.schema(
            df.withColumn("batch", batch_column).schema
        )
        return reader.parquet(*(partition.path for partition in partitions)).filter(
            col(date_column).isin(dates)
        )

    def deduplicate(flagged_df: DataFrame) -> DataFrame:
        return flagged_df.groupBy(*df.columns).agg(bool_or("_known").alias("_known"))

    seen_df = read_ledger().select(*df.columns, lit(True).alias("_known"))
    combined_df = df.withColumn("_known", lit(False)).unionByName(seen_df)
    new_df = (
        deduplicate(
            repartition_by_key(combined_df, df.columns, deduplicate, times_held=3)
        )
        .filter(~col("_known"))
        .drop("_known")
    )
    new_df = new_df.withColumns(
        {"batch": batch_column, "month": trunc(date_column, "month")}
    )
    new_df.sortWithinPartitions("month", date_column).write.mode("append").partitionBy(
        "month"
    ).parquet(ledger_path)
    return read_ledger().filter(col("batch") == batch_id).drop("batch")
