"""Shared sequence packing utilities: compact token id storage and training sequence assembly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    when,
)

from forecourt.llm.tasks import to_binary_array
from forecourt.llm.tokens import ID_TYPE, Vocabulary


def get_storage_dtype(vocabulary: Vocabulary) -> np.dtype:
    """Return the smallest dtype that fits every token id. Ids are stored and shuffled in it, then upcast at the end."""
    return np.min_scalar_type(vocabulary.size - 1).newbyteorder("<")


def widen_ids(ids: Column | str, storage_dtype: np.dtype) -> Column:
    """Upcast token ids from ``storage_dtype`` to little-endian 32-bit integers."""

    @arrow_udf("binary")
    def widen(blobs: pa.Array) -> pa.Array:
        values = np.frombuffer(b"".join(blobs.to_pylist()), storage_dtype)
        return to_binary_array(
            values.astype(ID_TYPE),
            pc.binary_length(blobs).to_numpy() // storage_dtype.itemsize,
        )

    return widen(ids)


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Assemble packed pieces into one row per ``sequence_id``, with ``n_tokens``, ``ids`` and the ordered ``pieces``.

    Sequences are padded to ``length`` unless their token count is a power of two. Empty input returns no rows.
    """
    metadata = struct(
        *(name for name in pieces.columns if name not in ("sequence_id", "ids"))
    ).alias("origin")
    grouped = pieces.groupBy("sequence_id").agg(
        collect_list(struct("offset", metadata, "ids")).alias("parts")
    )
    ordered = grouped.withColumn("parts", sort_array("parts"))
    concatenated = ordered.withColumn(
        "ids", aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    )

    n_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    padded = rpad(
        "ids", length * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    ids = when(bit_count(n_tokens) == 1, col("ids")).otherwise(padded)
    return concatenated.select(
        "sequence_id",
        n_tokens.alias("n_tokens"),
        ids.alias("ids"),
        col("parts.origin").alias("pieces"),
    )
