"""Read CSV scoring files. They are external input, so every line is validated and bad lines never fail the load."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    ltrim,
    monotonically_increasing_id,
    size,
    when,
)

from forecourt.functions.parsing import csv_fields, parse_strictly
from forecourt.operators.joins import Lookup, left_join_lookups
from forecourt.sources.schemas import SCORING_FIELDS, SCORING_LINES, TEXT
from forecourt.sources.scratch import materialise


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line: ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    Lines are numbered within each file block, then offset by the line count of the preceding blocks,
    so a large file is neither sorted nor read by a single task.
    """
    block_keys = ["file_name", "block_start"]
    # The IDs depend on the input partitioning, so materialise them before they are used.
    lines = materialise(
        spark.read.text(path).select(
            monotonically_increasing_id().alias("line_id"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            col("value").alias("line_text"),
        ),
        "lines",
    )
    block_stats = lines.groupBy(*block_keys).agg(
        F.max("line_id").alias("last_id"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = block_stats.select(
        *block_keys, (last_line_no - col("last_id")).alias("shift")
    )
    numbered_lines = lines.join(offsets, block_keys).withColumn(
        "line_no", (col("line_id") + col("shift")).cast("int")
    )
    return numbered_lines.select(*SCORING_LINES.names)


def parse_lines(lines: DataFrame, check_headers: bool = False) -> DataFrame:
    """Drop header lines and add a validation ``status`` and the typed fields to the remaining lines.

    The status is ``bad_shape``, ``no_reference``, ``bad_value`` or ``ok``, whichever applies first. With
    ``check_headers``, it is ``bad_header`` for every line of a file whose header does not list the expected
    fields in order. Fields are populated only for ``ok`` lines.
    """
    is_header = col("line_no") == 1
    split_lines = lines.filter(~is_header).withColumn(
        "fields", csv_fields(col("line_text"))
    )
    if check_headers:
        header_names = csv_fields(ltrim("line_text", lit("\ufeff")))
        bad_header_files = (
            lines.filter(
                is_header & ~header_names.eqNullSafe(lit(SCORING_FIELDS.names))
            )
            .select("file_name")
            .distinct()
        )
        split_lines = left_join_lookups(
            split_lines,
            Lookup(
                bad_header_files.withColumn("has_bad_header", lit(True)), ["file_name"]
            ),
        )
    raw_fields = [
        (field, get("fields", index)) for index, field in enumerate(SCORING_FIELDS)
    ]
    parsed_lines = split_lines.withColumns(
        {field.name: parse_strictly(text, field.dataType) for field, text in raw_fields}
    )
    parse_failures = (
        text.isNotNull() & col(field.name).isNull()
        for field, text in raw_fields
        if field.dataType != TEXT
    )
    status = (
        when(col("has_bad_header") if check_headers else lit(False), "bad_header")
        .when(~size("fields").eqNullSafe(len(SCORING_FIELDS)), "bad_shape")
        .when(col("reference").isNull(), "no_reference")
        .when(reduce(or_, parse_failures), "bad_value")
        .otherwise("ok")
    )
    field_exprs = (
        when(col("status") == "ok", col(name)).alias(name)
        for name in SCORING_FIELDS.names
    )
    return parsed_lines.withColumn("status", status).select(
        *lines.columns, "status", *field_exprs
    )
