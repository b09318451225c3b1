"""Helpers for the code that runs inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

_ROWS_PER_BATCH = 512


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        _, starts, counts = np.unique(
            (np.cumsum(lengths) - lengths) // max_bytes,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Wrap ``values`` in a zero-copy Arrow binary array whose row ``i`` holds the next ``counts[i]`` values."""
    offsets = pa.array(counts_to_offsets(counts) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    """Convert row tuples to an Arrow table with the given schema."""
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples, in order, using Arrow batches for serialisation."""

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, _ROWS_PER_BATCH).columns
                    )
                )

    def transform_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_rows in batched(transform(iter_rows(batches)), _ROWS_PER_BATCH):
            yield from to_arrow_table(output_rows, schema).to_batches()

    return df.mapInArrow(transform_partition, from_arrow_schema(schema))


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def make_attempt_filename(file_index: int, suffix: str) -> str:
    """Build a filename that is unique to this task attempt and sorts by partition and ``file_index``.

    A file is committed only once a manifest lists it, so orphan files from failed attempts are never read.
    """
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid4().hex[:12]}{suffix}"
