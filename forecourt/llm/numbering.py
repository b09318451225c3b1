"""Per-key row numbering for skewed tables, where one key may have more rows than a single task can sort."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct, when
from pyspark.sql.types import LongType, StructField, StructType

from forecourt.session import create_summary_df
from forecourt.sources.scratch import materialise, with_row_positions


def with_row_numbers(
    rows: DataFrame, key: str, order: Sequence[str], name: str
) -> DataFrame:
    """Add a column ``name`` with one-based row numbers per integer ``key``, in the given ``order``.

    A window function would send all rows of a key to one task. Instead, the table is evenly range-partitioned and
    each partition is sorted and numbered independently. A key that spans partitions is offset by its row count in
    the earlier ones. Nulls sort first and are treated as a regular key. Tied rows, however many, are split across
    partitions by their storage position.
    """
    partitioned = with_row_positions(rows, "unsorted").repartitionByRange(
        key, *order, "file", "place"
    )
    ordered = partitioned.sortWithinPartitions(key, *order).select(
        *rows.columns, spark_partition_id().alias("_range")
    )
    schema = StructType([*ordered.schema, StructField(name, LongType())])
    numbered = materialise(
        ordered.mapInArrow(partial(_number_rows_in_partition, key, name), schema),
        "numbered",
    )

    # There is one offset per partition, so this table is bounded by the number of shuffle partitions.
    offsets = create_summary_df(
        rows.sparkSession,
        _carries(numbered, key, name),
        "_range int, _first long, _carry long",
    )
    row_number = col(name) + when(
        col(key).eqNullSafe(col("_first")), col("_carry")
    ).otherwise(0)
    return numbered.join(broadcast(offsets), "_range").select(
        *rows.columns, row_number.alias(name)
    )


def _number_rows_in_partition(
    key: str, name: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Number the rows in each run of equal keys from 1, continuing across the batches of one partition."""
    last_key, last_row_number = None, 0
    for batch in filter(len, batches):
        run_ends = pc.run_end_encode(batch[key]).run_ends.to_numpy()
        run_lengths = np.diff(run_ends, prepend=0)
        row_numbers = np.arange(1, len(batch) + 1, dtype=np.int64) - np.repeat(
            run_ends - run_lengths, run_lengths
        )
        if batch[key][0].as_py() == last_key:
            row_numbers[: run_ends[0]] += last_row_number
        last_key = batch[key][-1].as_py()
        last_row_number = row_numbers[-1]
        yield batch.append_column(name, pa.array(row_numbers))


def _carries(
    numbered: DataFrame, key: str, name: str
) -> Iterator[tuple[int, int | None, int]]:
    """Yield each partition's id, its first key and that key's row count in earlier partitions."""
    boundaries = numbered.groupBy("_range").agg(
        F.min(struct(key)), F.max(struct(key, name))
    )
    prev_key, prev_key_count = None, 0
    for partition_id, (first_key,), (last_key, last_key_count) in sorted(
        boundaries.collect()
    ):
        offset = prev_key_count if first_key == prev_key else 0
        yield partition_id, first_key, offset
        prev_key = last_key
        prev_key_count = last_key_count + (offset if last_key == first_key else 0)
