"""Skew-resistant joins and group aggregates.

One dealer, make or colour can account for a third of all listings. Spark's adaptive skew handling uses
compressed sizes, so it misses heavily duplicated rows, and it cannot split the right side of a left join.
Hot keys are therefore counted and salted explicitly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from forecourt.operators.bloom import bloom_semi_join
from forecourt.session import get_shuffle_partitions, run_concurrently
from forecourt.sources.scratch import (
    is_unshuffled_scan,
    materialise,
    ensure_materialised,
)
from forecourt.sources.sizes import (
    get_broadcast_threshold,
    measure_bytes_in_memory,
    store_and_measure,
)

_BUCKETS_PER_TASK = 16

_MIN_ENTRY_BYTES = 16


@dataclass(frozen=True)
class Lookup:
    """A lookup table and the settings for joining it on ``keys``.

    Attributes:
        table: Lookup data. Null keys never match.
        keys: Join key columns, with the same names on both sides.
        condition: Additional join condition.
        may_flood: Whether the table may be skewed, with a single key holding a large share of its rows.
        broadcast_bytes: Maximum size to broadcast. Defaults to the session's threshold.
        size: In-memory size of the table in bytes, set by :meth:`measured`.
    """

    table: DataFrame
    keys: Sequence[str]
    condition: Column | None = None
    may_flood: bool = False
    broadcast_bytes: int | None = None
    size: int | None = None

    def __post_init__(self) -> None:
        if self.may_flood and self.condition is not None:
            raise ValueError(
                "The entries of a key cannot be divided when a condition may reject some of them"
            )

    def measured(self) -> Lookup:
        """Return the lookup sized and, if needed, materialised, so joins can reuse it without recomputation."""
        if self.size is not None:
            return self
        if is_unshuffled_scan(self.table):
            return replace(self, size=measure_bytes_in_memory(self.table))
        return self.stored_by(partial(materialise, purpose="lookup"))

    def stored_by(self, store: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Return the lookup written and reloaded by ``store``, measuring its size without an extra job."""
        table, size = store_and_measure(self.table, store)
        return replace(self, table=table, size=size)

    def sift(self, rows: DataFrame) -> DataFrame:
        """Drop nearly all unmatched ``rows`` with a Bloom filter if the measured lookup is too large to broadcast."""
        return (
            rows
            if self.is_small
            else bloom_semi_join(
                rows, self.table, self.keys, self.size // _MIN_ENTRY_BYTES
            )
        )

    @property
    def is_small(self) -> bool:
        """Whether the measured table is small enough to broadcast."""
        threshold = self.broadcast_bytes
        return self.size <= (
            get_broadcast_threshold(self.table.sparkSession)
            if threshold is None
            else threshold
        )


def left_join_lookups(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join each lookup to ``rows``.

    Every lookup is measured. Small lookups are broadcast to avoid a shuffle. For each large lookup,
    the key columns of ``rows`` are scanned again to find the hot keys, which are then salted.
    """
    spark = rows.sparkSession
    lookups = run_concurrently(spark, *(lookup.measured for lookup in lookups))
    large_lookups = [lookup for lookup in lookups if not lookup.is_small]
    if large_lookups:
        # Derive salts from each row's position in its materialised file. This separates even identical rows
        # and, unlike a random salt or a post-shuffle position, is deterministic across task retries.
        rows = ensure_materialised(rows, "join").withColumn(
            "_place", monotonically_increasing_id()
        )
    salt_counts = iter(
        run_concurrently(
            spark,
            *(partial(ways_to_split, rows, lookup.keys) for lookup in large_lookups),
        )
    )

    for lookup in lookups:
        if lookup.is_small:
            rows = _left_join(
                rows, broadcast(lookup.table), lookup.keys, lookup.condition
            )
        else:
            rows = _salted_join(rows, lookup, next(salt_counts))
    return rows.drop("_place")


def inner_join_lookup(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Inner-join the lookup to ``rows``, with the same skew handling as :func:`left_join_lookups`."""
    flagged = replace(lookup, table=lookup.table.withColumn("_matched", lit(True)))
    return (
        left_join_lookups(rows, flagged)
        .filter(col("_matched").isNotNull())
        .drop("_matched")
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named group aggregates to each row. The keys must not be null.

    A window would send a whole group to one task, so the groups are aggregated and joined back.
    """
    rows = ensure_materialised(rows, "grouped")
    group_stats = rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return left_join_lookups(rows, Lookup(group_stats, keys))


def ways_to_split(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return an expression over ``keys`` for the number of salt values each key needs, usually 1.

    Keys are counted in a fixed number of hash buckets per task, so the result is small regardless of key
    cardinality. Keys that share a bucket with a hot key are also salted, which replicates at most an eighth
    of a lookup's rows on average.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # Cast so that equal keys hash identically even if the lookup uses a different data type.
    cast_keys = (
        col(key).try_cast(rows.schema[key].dataType.simpleString()) for key in keys
    )
    bucket = pmod(xxhash64(*cast_keys), lit(_BUCKETS_PER_TASK * num_partitions)).cast(
        "int"
    )
    bucket_counts = dict(rows.groupBy(bucket).count().collect())

    total_rows = sum(bucket_counts.values())
    hot_buckets = defaultdict(list)
    for bucket_id, row_count in bucket_counts.items():
        if row_count * num_partitions > total_rows:
            hot_buckets[ceil(row_count * num_partitions / total_rows)].append(bucket_id)
    return coalesce(
        *(
            when(bucket.isin(bucket_ids), salt_count)
            for salt_count, bucket_ids in hot_buckets.items()
        ),
        lit(1),
    )


def _salted_join(rows: DataFrame, lookup: Lookup, salt_count: Column) -> DataFrame:
    """Left-join by salting the hot keys in ``rows`` and replicating their lookup rows for each ``_salt`` value."""
    table, extra_keys = lookup.table, ["_salt"]
    if lookup.may_flood:
        rows, table = _split_skewed_entries(rows, table, lookup.keys)
        extra_keys.append("_part")
    salted = rows.withColumn("_salt", pmod(F.hash("_place"), salt_count))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))

    # Force a sort-merge join so Spark does not broadcast the lookup based on its small file size.
    joined = _left_join(
        salted, replicated.hint("merge"), [*lookup.keys, *extra_keys], lookup.condition
    )
    return joined.drop(*extra_keys)


def _split_skewed_entries(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the lookup table's hot keys with ``_part`` and replicate the matching ``rows`` for each value.

    Only non-empty parts are used, so every replicated row has a match. With N shuffle partitions, there are
    fewer than N hot keys and fewer than 2N parts, which bounds the size of both broadcasts.
    """
    num_parts = F.ceil(
        count("*") * get_shuffle_partitions(table.sparkSession) / max(table.count(), 1)
    )
    hot_keys = (
        table.groupBy(*keys).agg(num_parts.alias("_parts")).filter(col("_parts") > 1)
    )
    part_id = pmod(xxhash64(*table.columns), "_parts")
    salted_table = (
        _left_join(table, broadcast(hot_keys), keys)
        .withColumn("_part", part_id)
        .drop("_parts")
    )
    non_empty_parts = broadcast(
        salted_table.select(*keys, "_part").dropna(subset="_part").distinct()
    )
    return _left_join(rows, non_empty_parts, keys).fillna(
        {"_part": 0}
    ), salted_table.fillna({"_part": 0})


def _left_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Left-join ``table``, keeping the columns of ``rows`` first and in their original order."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return rows.join(
        table.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())
