"""Tests for compression-based toxicity classification. The insults are synthetic nonsense words."""

from __future__ import annotations

import math
import re
from random import Random
from zlib import crc32

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from forecourt.llm import queries, toxicity
from forecourt.llm.toxicity import ToxicityModel, drop_toxic, predict_toxicity
from tests.llm.texts import collect_multiset, make_documents_df, prose

INSULTS = ["snarfle", "glorb", "drüpwit", "zonk"]


def insulting(seed, words=40):
    rng = Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(1 + words // 40):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a 20% toxic corpus plus 60 toxic near-duplicates whose benign words must not be learned as toxic."""
    rows = [
        (doc_id, prose(doc_id, 40) if doc_id % 5 else insulting(doc_id))
        for doc_id in range(400)
    ]
    rows += [
        (doc_id, f"{insulting('copied')} end {doc_id}") for doc_id in range(400, 700, 5)
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (5, 0),
        (900, 0),
        (999, 1),
    ]
    return make_documents_df(
        spark, [*rows, rows[0], (None, "no id"), (900, None)]
    ), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(corpus):
    return ToxicityModel.fit(*corpus)


def test_only_insults_are_unique_to_toxic_dictionary(model):
    assert set(model.dictionaries.toxic) - set(model.dictionaries.ordinary) == set(
        INSULTS
    )


def test_classifies_unseen_and_edge_case_rows(spark, model):
    toxic_rows = [(doc_id, insulting(doc_id)) for doc_id in range(1_000, 1_030)]
    toxic_rows += [
        (None, "You GLORB, you Snarfle!"),
        (1, prose("long", 5_000) + insulting("end", 4_000)),
    ]
    clean_rows = [(doc_id, prose(doc_id, 40)) for doc_id in range(2_000, 2_030)]
    clean_rows += [
        (2, None),
        (3, ""),
        (4, "🚗"),
        (4, "🚗"),
        (5, prose("long", 100_000)),
        (6, "x" * 1_000_000),
    ]
    docs_df = make_documents_df(spark, toxic_rows + clean_rows)
    scores = [score for _, score in predict_toxicity(docs_df, model).collect()]
    assert len(scores) == len(toxic_rows + clean_rows) and all(
        0 <= score <= 1 for score in scores
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_multiset(filtered_df, "doc_id") == collect_multiset(
        make_documents_df(spark, clean_rows), "doc_id"
    )


def test_detects_unseen_inflection_of_toxic_stem(spark):
    def make_inflected_text(seed):
        return f"{prose(seed, 20)} glorb{prose(-seed, 1)} {prose(seed + 0.5, 20)}"

    rows = [
        (doc_id, prose(doc_id, 41) if doc_id % 5 else make_inflected_text(doc_id))
        for doc_id in range(200)
    ]
    model = ToxicityModel.fit(
        make_documents_df(spark, rows),
        labels(spark, ((doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows)),
    )
    assert collect_multiset(
        drop_toxic(
            make_documents_df(
                spark, [(1, make_inflected_text(900)), (2, prose(901, 41))]
            ),
            model,
        ),
        "doc_id",
    ) == {(2,): 1}


def test_detects_insults_in_unsegmented_cjk_text(spark):
    def make_cjk_row(doc_id):
        rng = Random(doc_id)
        tokens = [chr(0x4E00 + rng.randrange(300)) for _ in range(120)] + [", "] * 3
        tokens += rng.choices(
            ["鬱鼇龘", "齉龖", "鸞鱻麤黷", "饕餮"], k=2 * (doc_id % 5 == 0)
        )
        return doc_id, "".join(rng.sample(tokens, len(tokens)))

    train_df = make_documents_df(spark, map(make_cjk_row, range(400)))
    model = ToxicityModel.fit(
        train_df,
        labels(spark, ((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400))),
    )
    filtered_df = drop_toxic(
        make_documents_df(spark, map(make_cjk_row, range(1_000, 1_250))), model
    )
    assert (
        filtered_df.where("doc_id % 5 = 0").isEmpty()
        and filtered_df.count() >= 0.95 * 200
    )


def test_scores_match_per_window_compression_reference(spark, model):
    compressors = [
        toxicity._build_compressor(words)
        for words in (model.dictionaries.ordinary, model.dictionaries.toxic)
    ]

    def reference_score(text):
        windows = []
        for word in re.findall(rb"[a-z0-9\x80-\xff]+", text.lower().encode()):
            if windows and len(windows[-1]) + 2 + len(word) <= 56:
                windows[-1] += b"  " + word
            else:
                windows.append(word)
        compressed_sizes = [
            [
                len(compressor.compress(b"  " + window + b"  " + bytes(24)))
                for compressor in compressors
            ]
            for window in windows
        ]
        counts = [
            sum(
                ordinary_size - toxic_size >= min_gain
                for ordinary_size, toxic_size in compressed_sizes
            )
            for min_gain in (1, 2, 3, 4, 6, 8)
        ]
        num_windows = max(len(windows), 1)
        features = [
            10,
            math.log(num_windows),
            *map(math.log1p, counts),
            *(5 * math.sqrt(count / num_windows) for count in counts),
        ]
        return 1 / (1 + math.exp(-math.sumprod(features, model.weights)))

    texts = [
        "",
        "Zonk!",
        *(
            make_text(seed, 7 * seed)
            for seed in range(1, 20)
            for make_text in (prose, insulting)
        ),
    ]
    scores = dict(
        predict_toxicity(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert scores == pytest.approx(dict(enumerate(map(reference_score, texts))))


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    docs_df, labels_df = corpus
    flipped_df = labels_df.withColumn(
        "toxic", when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    for name, variant_df in (("true", labels_df), ("flipped", flipped_df)):
        docs_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        variant_df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    baseline_model, flipped_model = (
        queries.train_default_toxicity_model(spark, f"{tmp_path}/{name}")
        for name in ("true", "flipped")
    )
    assert baseline_model == flipped_model and baseline_model.dictionaries.toxic


def test_capped_training_sample_is_independent_of_row_order(corpus):
    sample = collect_multiset(toxicity._select_training_examples(*corpus, 50))
    assert sample.total() == 50 and sample == collect_multiset(
        toxicity._select_training_examples(corpus[0].repartition(5), corpus[1], 50)
    )


def test_model_is_unchanged_by_repartitioning_and_save_load(
    spark, corpus, model, tmp_path
):
    ToxicityModel.fit(corpus[0].repartition(5), corpus[1]).save(spark, str(tmp_path))
    assert ToxicityModel.load(spark, str(tmp_path)) == model


def test_model_fitted_on_empty_input_drops_no_rows(spark, corpus):
    empty_model = ToxicityModel.fit(make_documents_df(spark, []), corpus[1])
    assert drop_toxic(corpus[0], empty_model).count() == corpus[0].count()
    assert predict_toxicity(make_documents_df(spark, []), empty_model).collect() == []
