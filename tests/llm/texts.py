"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "row record rank start file place fingerprint kept score _salt _place _matched _metadata a.b".split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``source`` (null if omitted), plus ``CONFLICTING_COLUMNS``."""
    rows = [(*row, None)[:3] for row in rows]
    fields = [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(fields)
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(partitions)


def prose(seed: object, words: int) -> str:
    """Generate a deterministic sequence of random words that varies by seed."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdéfghiklmnöprstuw", k=rng.randint(3, 7)))
        for _ in range(words)
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, converting nested lists to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, (df.select(*columns) if columns else df).collect()))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
