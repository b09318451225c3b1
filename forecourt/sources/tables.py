"""Versioned Parquet tables with atomic overwrite, delete and upsert.

An interrupted write leaves the existing rows intact. Each write can include ``notes`` (commit metadata such as
the last applied batch), which are committed atomically with the rows; restartable jobs rely on this. A change
that conflicts with a concurrent commit is retried against the new version, so neither update is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import suppress
from functools import partial, reduce
from itertools import zip_longest
from math import ceil
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from forecourt.operators.joins import Lookup
from forecourt.operators.keyed import (
    get_max_row_per_key,
    upsert_by_key,
    with_keys_of,
    anti_join,
)
from forecourt.sources.files import Folder
from forecourt.sources.versions import VersionRecord, VersionConflict, VersionLog

T = TypeVar("T")

# Takes a DataFrame with distinct keys and returns the stored rows that match those keys.
RowLookup = Callable[[DataFrame], DataFrame]

_MAX_ATTEMPTS = 20

_BUCKET_COLUMN = "key_bucket"

# Compaction skips a layer whose size exceeds this multiple of all newer layers combined.
_LAYER_RATIO = 4


class Table:
    """A versioned Parquet table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.versions = VersionLog(spark, path)
        self.path = self.versions.path

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.latest() is not None

    def notes(self) -> dict[str, Any]:
        """Return the current version's commit metadata, or an empty dict if the table does not exist."""
        return self.versions.notes()

    def read(self) -> DataFrame:
        """Return a snapshot of the table, including upserts. Later writes do not affect the snapshot."""
        return self._rows_of(self.versions.current())

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``df``, regardless of concurrent changes, and read back the written rows."""
        return self._replace(df, notes, after=None)

    def delete_where(self, condition: Column | str) -> DataFrame:
        """Delete rows where ``condition`` is true. Rows where it evaluates to null are kept."""
        delete_condition = expr(condition) if isinstance(condition, str) else condition
        return _retry_on_conflict(
            partial(self._rewrite, ~delete_condition.eqNullSafe(True))
        )

    def _rewrite(self, keep_condition: Column) -> DataFrame:
        record = self.versions.current()
        return self._replace(
            self._rows_of(record).filter(keep_condition),
            record["notes"],
            record["number"],
        )

    def _replace(
        self, df: DataFrame, notes: dict[str, Any], after: int | None
    ) -> DataFrame:
        folder = self._write_folder(df)
        schema = df.schema.jsonValue()
        self.versions.commit([folder], after=after, schema=schema, notes=notes)
        return self._read([folder], schema)

    def _rows_of(
        self, record: VersionRecord, buckets: Iterable[int] | None = None
    ) -> DataFrame:
        base, *upserts = self._layers(record, buckets)
        keys = record.get("keys")
        return (
            upsert_by_key(base, _merge_layers(upserts, keys), keys) if upserts else base
        )

    def _layers(
        self, record: VersionRecord, buckets: Iterable[int] | None = None
    ) -> list[DataFrame]:
        """Return one DataFrame per layer, oldest first, across the given buckets (all by default)."""
        if "buckets" not in record:
            return [
                self._read([folder], record["schema"]) for folder in record["folders"]
            ]
        paths = (
            _get_bucket_layers(record, bucket)
            for bucket in (
                range(len(record["buckets"])) if buckets is None else buckets
            )
        )
        return [
            self._read(filter(None, layer), record["schema"])
            for layer in [*zip_longest(*paths)] or [()]
        ]

    def _write_folder(self, df: DataFrame) -> str:
        folder = self.versions.new_folder()
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def _read(self, folders: Iterable[str], schema_json: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )


class KeyedTable(Table):
    """A table with one row per key. Key comparisons are null-safe.

    Rows are hash-partitioned into bucket directories, and a change reads only the buckets for its keys. An upsert
    writes the incoming rows as a new layer, which is merged on read. Files are sorted by key, so lookups also skip
    most of the data within a bucket. Deleting a key rewrites its bucket.

    When a bucket has more than ``compact_after`` layers, the newer ones are compacted. An older layer is included only
    once they reach a quarter of its size, so small batches do not rewrite a large table even if they touch every bucket.

    A new table starts with ``buckets`` buckets. When they exceed ``bucket_bytes``, the table is repartitioned into at
    least four times as many, so the cost of updating one key does not grow with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
        buckets: int = 8,
        bucket_bytes: int = 1 << 30,
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.compact_after = compact_after
        self.buckets = buckets
        self.bucket_bytes = bucket_bytes

    def upsert(
        self, df: DataFrame, *, check_keys: bool = True, **notes: Any
    ) -> DataFrame:
        """Upsert ``df`` by key and read back the written rows.

        Duplicate keys raise an error and leave the table unchanged. Callers that have already grouped
        by the key can skip this check with ``check_keys=False``.
        """
        num_buckets = self._bucket_count(self.versions.latest())
        folder = self._write_buckets(df, num_buckets)
        written_df = self._read([folder], df.schema.jsonValue()).drop(_BUCKET_COLUMN)
        if check_keys:
            self._reject_repeated_keys(written_df)

        def try_upsert() -> None:
            record = self._latest_in_buckets()
            current_num_buckets = self._bucket_count(record)
            layer_folder = (
                folder
                if current_num_buckets == num_buckets
                else self._write_buckets(written_df, current_num_buckets)
            )
            self._lay_over(record, layer_folder, df.schema, notes)

        _retry_on_conflict(try_upsert)
        return written_df

    def merge(
        self,
        merge_fn: Callable[
            [RowLookup | None, dict[str, Any]], tuple[DataFrame, dict[str, Any]] | None
        ],
    ) -> None:
        """Upsert rows computed from the table's current contents.

        ``merge_fn`` receives a row lookup (``None`` if the table does not exist yet) and the commit metadata. It
        returns at most one row per key along with new metadata, or ``None`` to leave the table unchanged.
        It is called again if another writer commits concurrently.
        """

        def try_merge() -> None:
            record = self._latest_in_buckets()
            if result := (
                merge_fn(partial(self._find, record), record["notes"])
                if record
                else merge_fn(None, {})
            ):
                df, notes = result
                self._lay_over(
                    record,
                    self._write_buckets(df, self._bucket_count(record)),
                    df.schema,
                    notes,
                )

        _retry_on_conflict(try_merge)

    def find(self, wanted: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``wanted``."""
        return self._find(self.versions.current(), wanted)

    def delete_keys(self, deletes_df: DataFrame) -> None:
        """Delete the stored rows whose keys appear in ``deletes_df``, reading only the affected buckets."""
        keys_df = Lookup(deletes_df.select(*self.keys), self.keys).measured().table

        def try_delete() -> None:
            record = self._latest_in_buckets()
            if record and (buckets := self._whereabouts(record, keys_df)[0]):
                self._rewrite_buckets(
                    record,
                    buckets,
                    anti_join(self._rows_of(record, buckets), keys_df, self.keys),
                )

        _retry_on_conflict(try_delete)

    def _find(self, record: VersionRecord, wanted: DataFrame) -> DataFrame:
        """Look up rows by key, filtering the layers of the matching buckets before merging them."""
        key_lookup = Lookup(wanted.select(*self.keys), self.keys).measured()
        buckets, in_key_range = self._whereabouts(record, key_lookup.table)
        layers = [layer.filter(in_key_range) for layer in self._layers(record, buckets)]
        return _merge_layers(
            layers, self.keys, partial(with_keys_of, wanted=key_lookup)
        )

    def _whereabouts(
        self, record: VersionRecord, keys_df: DataFrame
    ) -> tuple[list[int], Column]:
        """Return the bucket IDs for ``keys_df`` and a key range predicate that can be pushed down to the scan."""
        table_schema = StructType.fromJson(record["schema"])
        first_key = col(self.keys[0])
        self._check_fit(table_schema, record)
        bucket = self._bucket(table_schema, self._bucket_count(record))
        buckets, min_key, max_key = keys_df.agg(
            collect_set(bucket), F.min(first_key), F.max(first_key)
        ).first()
        return buckets, first_key.between(min_key, max_key) | first_key.isNull()

    def _latest_in_buckets(self) -> VersionRecord | None:
        """Return the latest version record, first rewriting the table into buckets if it is unbucketed."""
        record = self.versions.latest()
        if record is None or "buckets" in record:
            return record
        self._replace(self._rows_of(record), record["notes"], record["number"])
        return self._latest_in_buckets()

    def _replace(
        self,
        df: DataFrame,
        notes: dict[str, Any],
        after: int | None,
        num_buckets: int = 0,
    ) -> DataFrame:
        record = self._empty(
            df.schema, num_buckets or self._bucket_count(self.versions.latest()), after
        )
        folder = self._write_buckets(df, len(record["buckets"]))
        return self._rows_of(self._commit(record | {"notes": notes}, folder))

    def _lay_over(
        self,
        record: VersionRecord | None,
        folder: str,
        schema: StructType,
        notes: dict[str, Any],
    ) -> None:
        record = record or self._empty(schema, self.buckets, 0)
        self._check_fit(schema, record)
        record = self._commit(record | {"notes": record["notes"] | notes}, folder)
        # A conflict is safe to ignore here: the concurrent upsert runs its own table maintenance.
        with suppress(VersionConflict):
            self._tidy(record)

    def _tidy(self, record: VersionRecord) -> None:
        """Rebucket or compact the table if needed. Hashing distributes rows evenly, so only one bucket is measured."""
        size = sum(map(self._size, _get_bucket_layers(record, 0)[:1]))
        buckets_to_compact = [
            bucket
            for bucket, layers in enumerate(record["buckets"])
            if len(layers) > self.compact_after
        ]
        if size > self.bucket_bytes:
            num_buckets = len(record["buckets"]) * ceil(4 * size / self.bucket_bytes)
            self._replace(
                self._rows_of(record), record["notes"], record["number"], num_buckets
            )
        elif buckets_to_compact:
            self._compact(record, buckets_to_compact)

    def _compact(self, record: VersionRecord, buckets: Sequence[int]) -> None:
        """Compact ``buckets``, retaining at most half the layer limit to leave room for further upserts."""
        sizes = list(map(self._size, _get_bucket_layers(record, buckets[0])))
        num_retained = 0
        while num_retained < self.compact_after // 2 and sizes[
            num_retained
        ] > _LAYER_RATIO * sum(sizes[num_retained + 1 :]):
            num_retained += 1
        if num_retained:
            compacted_df = _merge_layers(
                self._layers(record, buckets)[num_retained:], self.keys
            )
        else:
            compacted_df = self._rows_of(record, buckets)
        self._rewrite_buckets(record, buckets, compacted_df, num_retained)

    def _size(self, folder: str) -> int:
        return Folder(self.spark, f"{self.path}/{folder}").size()

    def _rewrite_buckets(
        self,
        record: VersionRecord,
        buckets: Collection[int],
        df: DataFrame,
        num_retained: int = 0,
    ) -> None:
        self._commit(
            record,
            self._write_buckets(df, len(record["buckets"])),
            set(buckets),
            num_retained,
        )

    def _commit(
        self,
        record: VersionRecord,
        folder: str,
        rewritten: Collection[int] = (),
        num_retained: int = 0,
    ) -> VersionRecord:
        """Commit ``folder`` as a new layer on top of ``record`` and return the new version record.

        Buckets in ``rewritten`` keep only their oldest ``num_retained`` layers. A record stores each bucket's
        layers as indexes into its folder list.
        """
        partition_dirs = set(Folder(self.spark, f"{self.path}/{folder}").names())
        folders = [*record["folders"], folder]
        bucket_layers = [[*layers] for layers in record["buckets"]]
        for bucket, layers in enumerate(bucket_layers):
            if bucket in rewritten:
                del layers[num_retained:]
            if f"{_BUCKET_COLUMN}={bucket}" in partition_dirs:
                layers.append(len(folders) - 1)
        index_map = {
            old: new for new, old in enumerate(sorted(set().union(*bucket_layers)))
        }
        metadata = {name: record[name] for name in ("schema", "keys", "notes")}
        metadata["buckets"] = [
            [index_map[old] for old in layers] for layers in bucket_layers
        ]
        active_folders = [folders[old] for old in index_map]
        self.versions.commit(active_folders, after=record["number"], **metadata)
        return metadata | {
            "folders": active_folders,
            "number": None if record["number"] is None else record["number"] + 1,
        }

    def _empty(
        self, schema: StructType, num_buckets: int, version: int | None
    ) -> VersionRecord:
        layout = {"keys": self.keys, "folders": [], "buckets": [[]] * num_buckets}
        return layout | {"number": version, "schema": schema.jsonValue(), "notes": {}}

    def _bucket_count(self, record: VersionRecord | None) -> int:
        return (
            len(record["buckets"]) if record and "buckets" in record else self.buckets
        )

    def _bucket(self, table_schema: StructType, num_buckets: int) -> Column:
        """Return the bucket ID expression, casting keys to the table's types so they hash consistently."""
        cast_keys = (
            col(key).try_cast(table_schema[key].dataType.simpleString())
            for key in self.keys
        )
        return pmod(xxhash64(*cast_keys), lit(num_buckets)).cast("int")

    def _write_buckets(self, df: DataFrame, num_buckets: int) -> str:
        """Write ``df`` by bucket. Rebalancing yields one file per bucket for small batches and splits large buckets across tasks."""
        if _BUCKET_COLUMN in df.columns:
            raise ValueError(
                f"The column name {_BUCKET_COLUMN} is reserved in a keyed table"
            )
        folder = self.versions.new_folder()
        bucketed_df = df.withColumn(
            _BUCKET_COLUMN, self._bucket(df.schema, num_buckets)
        ).hint("rebalance", col(_BUCKET_COLUMN))
        bucketed_df.sortWithinPartitions(
            _BUCKET_COLUMN, self.keys[0]
        ).write.partitionBy(_BUCKET_COLUMN).parquet(f"{self.path}/{folder}")
        return folder

    def _check_fit(self, schema: StructType, record: VersionRecord) -> None:
        table_schema = StructType.fromJson(record["schema"])
        if {field.simpleString() for field in schema} != {
            field.simpleString() for field in table_schema
        }:
            raise ValueError(
                f"{self.path} holds {table_schema.simpleString()}, not {schema.simpleString()}"
            )
        if record.get("keys", self.keys) != self.keys:
            raise ValueError(
                f"{self.path} is keyed by {record['keys']}, not by {self.keys}"
            )

    def _reject_repeated_keys(self, df: DataFrame) -> None:
        key_counts_df = df.groupBy(*self.keys).agg(count("*").alias("_rows"))
        duplicate_key = (
            key_counts_df.filter(col("_rows") > 1).select(*self.keys).first()
        )
        if duplicate_key is not None:
            raise ValueError(
                f"The rows for {self.path} hold the key {duplicate_key.asDict()} more than once"
            )


def _get_bucket_layers(record: VersionRecord, bucket: int) -> list[str]:
    """Return the relative paths of a bucket's layers, oldest first."""
    return [
        f"{record['folders'][index]}/{_BUCKET_COLUMN}={bucket}"
        for index in record["buckets"][bucket]
    ]


def _retry_on_conflict(write_fn: Callable[[], T]) -> T:
    for _ in range(_MAX_ATTEMPTS - 1):
        with suppress(VersionConflict):
            return write_fn()
    return write_fn()


def _merge_layers(
    layers: list[DataFrame],
    keys: list[str],
    filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``filter_fn``, then return each key's row from the newest layer that contains it."""
    if len(layers) == 1:
        return filter_fn(layers[0])
    indexed_layers = (
        df.withColumn("_layer", lit(index)) for index, df in enumerate(layers)
    )
    return get_max_row_per_key(
        filter_fn(reduce(DataFrame.unionByName, indexed_layers)), keys, ["_layer"]
    ).drop("_layer")
