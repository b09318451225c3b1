"""End-to-end tests from documents to packed sequences, on a synthetic corpus with known rows for each stage to drop."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from forecourt.sources.scratch import materialise
from tests.llm.test_packing import assert_packs_exactly
from tests.llm.test_toxicity import insulting
from tests.llm.texts import collect_multiset, make_documents_df, prose

QUESTION = prose("question", 12)
LONG = prose("long", 20_000)
CLEAN_DOCS = [(doc_id, prose(doc_id, 40)) for doc_id in range(300)] + [
    (300, LONG),
    (301, None),
    (None, "no id"),
]
DROPPED_DOCS_BY_STAGE = {
    "toxicity": [(doc_id, insulting(doc_id)) for doc_id in range(400, 480)],
    "exact_dedup": [
        CLEAN_DOCS[0],
        (500, CLEAN_DOCS[1][1].replace(" ", "\n")),
        (501, ""),
    ],
    "simhash_near_dedup": [
        (510, f"{LONG} more"),
        (511, CLEAN_DOCS[2][1].replace("a", "A")),
    ],
    "decontamination": [(520, f"{prose('host', 30)} {QUESTION}")],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN_DOCS,
        *(
            row
            for dropped_docs in DROPPED_DOCS_BY_STAGE.values()
            for row in dropped_docs
        ),
    ]
    rows_with_source = [
        (*row, [None, "web", "books"][index % 3]) for index, row in enumerate(rows)
    ]
    make_documents_df(spark, rows_with_source).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labelled_ids = [*range(300), *range(400, 480)]
    labels = pa.table(
        {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id >= 400) for doc_id in labelled_ids],
        }
    )
    pq.write_table(labels, corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialise(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes and not collect_multiset(
            filtered_df
        ) - collect_multiset(docs_df)
        assert collect_multiset(docs_df, "doc_id", "text") - collect_multiset(
            filtered_df, "doc_id", "text"
        ) == Counter(DROPPED_DOCS_BY_STAGE[name])
        docs_df = filtered_df


def test_pipeline_packs_only_clean_documents(spark, folder):
    assert_packs_exactly(corpus_pipeline.run(spark, folder).collect(), CLEAN_DOCS)


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, make_documents_df(spark, []), folder).collect() == []
