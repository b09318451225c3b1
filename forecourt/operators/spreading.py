"""Repartitioning that bounds the rows per task, for high-cardinality aggregations that barely reduce the row count.

Counters are about fifty times larger in memory than in Parquet. A plain aggregation builds a hash table for
an entire input split, then shuffles to a number of partitions that does not depend on the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

TASK_ROWS = 1_000_000

# Shuffle writes are unbuffered up to this many partitions (Spark's bypass merge threshold), which justifies
# making tasks a few times larger.
_UNBUFFERED_PARTITIONS, _STRETCH = 200, 4

# Keys are counted in hash buckets. A bucket is skewed if it exceeds TASK_ROWS plus _FLOOD times the average size.
_BUCKETS, _FLOOD = 4096, 8


def repartition_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    pre_aggregate: Callable[[DataFrame], DataFrame],
    times_held: int = 1,
) -> DataFrame:
    """Repartition ``rows`` by ``keys``, scaling the partition count to the row count. Triggers a count job.

    Rows with skewed keys first go through ``pre_aggregate``, an aggregation that combines them map-side and
    returns the same columns. It must not change the caller's final result.
    ``times_held`` is the number of downstream hash tables and sorts that hold each row; tasks shrink by that factor.
    """
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    estimated_tasks = total_rows * times_held / TASK_ROWS
    if estimated_tasks <= 1:
        return rows.repartition(*keys)
    if hot_buckets := [
        bucket_id
        for bucket_id, row_count in bucket_counts.items()
        if row_count > TASK_ROWS + _FLOOD * total_rows / _BUCKETS
    ]:
        rows = rows.filter(~bucket.isin(hot_buckets)).unionByName(
            pre_aggregate(rows.filter(bucket.isin(hot_buckets)))
        )
    num_partitions = max(
        min(ceil(estimated_tasks), _UNBUFFERED_PARTITIONS),
        ceil(estimated_tasks / _STRETCH),
    )
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )
