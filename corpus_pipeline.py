"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir``
is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the
last returns a subset of its input rows unchanged, including extra columns. Null text is treated as empty,
long text is not truncated, null ids sort last, and empty input produces empty output. See
:mod:`forecourt.llm.corpus` for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.corpus import read_table
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.exact_dedup import drop_exact_duplicates
from forecourt.llm.queries import pack_with_defaults, train_default_toxicity_model
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.llm.toxicity import drop_toxic
from forecourt.sources.scratch import workspace


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on ``labels``. Duplicate rows get the same prediction."""
    return drop_toxic(docs, train_default_toxicity_model(spark, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalised text, keeping one row with the smallest id, even among identical rows."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash near-duplicate cluster, even among identical rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences. Return one row per chunk, with its position and ids."""
    return pack_with_defaults(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with workspace(spark) as materialise:
            docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
