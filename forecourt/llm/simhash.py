"""Near-duplicate detection with SimHash: similar texts get 64-bit fingerprints with a small Hamming distance.

The texts are read once; all later stages operate on fingerprints. Fingerprints are deduplicated before the
search, so a group of exact duplicates costs no more than a single document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from forecourt.llm.corpus import (
    select_keyed_records,
    select_keyed_texts,
    drop_rejected_rows,
)
from forecourt.llm.pigeonhole import FINGERPRINT_BITS, find_spanning_edges
from forecourt.operators.components import connected_components
from forecourt.operators.joins import Lookup, left_join_lookups, with_group_aggregates
from forecourt.sources.scratch import materialise, workspace

_HASH_SEED = 42

# Long texts are processed in batches of this many shingles so that the uint16 bit counts cannot overflow.
_SHINGLES_PER_BATCH = 65_535


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` per input row.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and no match is missed.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    ``kept`` flags exactly one row with that id, even among duplicate rows. Null texts and texts with no words
    have fingerprint 0 and are matched like any other.
    """
    return _cluster_near_duplicates(
        select_keyed_texts(docs), shingle_words, max_distance
    ).drop("row")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` flags as ``kept``, with all their original columns."""
    records = select_keyed_records(docs)
    return drop_rejected_rows(
        records,
        _cluster_near_duplicates(records, shingle_words, max_distance).filter(
            ~col("kept")
        ),
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Every occurrence of a shingle is counted,
    and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))

    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for offset in range(0, n_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(
            hashes, "<u8", min(_SHINGLES_PER_BATCH, n_shingles - offset)
        )
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _cluster_near_duplicates(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    with workspace(texts.sparkSession) as persist_result:
        fingerprints = materialise(
            _compute_fingerprints(texts, shingle_words), "simhashes"
        )
        components = connected_components(
            find_spanning_edges(fingerprints, max_distance), "left", "right"
        )
        joined = left_join_lookups(
            fingerprints,
            Lookup(
                components.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
            ),
        )
        with_roots = joined.withColumn("root", coalesce("root", "fingerprint"))
        clusters = with_group_aggregates(
            with_roots, ["root"], keeper=F.min("row")
        ).select(
            "row",
            "row.doc_id",
            "fingerprint",
            col("keeper.doc_id").alias("component_id"),
            (col("row") == col("keeper")).alias("kept"),
        )
        return persist_result(clusters, "near-duplicates")


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                simhash(text.as_py(), shingle_words)
                for text in batch["text"].cast(pa.large_binary())
            ]
            yield pa.record_batch(
                [batch["row"], pa.array(fingerprints, pa.int64())],
                ["row", "fingerprint"],
            )

    schema = StructType([texts.schema["row"]]).add("fingerprint", "long")
    return texts.select("row", "text").mapInArrow(fingerprint_batches, schema)
