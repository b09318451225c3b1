"""Tests for benchmark decontamination."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from forecourt.llm import decontamination, queries
from forecourt.llm.corpus import select_keyed_texts
from forecourt.llm.decontamination import contamination, drop_contaminated
from tests.comparing import assert_matches_sql
from tests.llm.texts import collect_multiset, make_documents_df, prose


def items(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(docs, benchmark, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in benchmark):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in docs):
        matched_positions, matched_item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_item_ids)
        )


@pytest.mark.parametrize("size, sieve_rows", [(10, 1 << 20), (6, 1)])
def test_winnowing_finds_all_matching_ngrams_despite_ties(
    spark, size, sieve_rows, at_any_size
):
    rng = Random(size)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é", "7"]) + rng.choice([" ", "_", ".\n"])
            for _ in range(n_words)
        )

    benchmark = list(
        enumerate(
            [
                *map(generate_text, (5, 7, 8, 9, 10, 11, 14, 30, 60)),
                "rare",
                "rare Pair",
                "a " * 12,
            ]
        )
    )
    docs = [(i, generate_text(i % 70)) for i in range(300)]
    docs += [
        (300 + i, f"{generate_text(i)}{text} {generate_text(i % 3)}")
        for i, text in benchmark
    ]
    report_df = contamination(
        make_documents_df(spark, docs), items(spark, benchmark), size, sieve_rows
    )
    assert collect_multiset(
        report_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == Counter(reference_contamination(docs, benchmark, size))


def test_handles_edge_case_rows(spark, as_if_large):
    question = prose("question", 14)
    null_id_text = prose("unnamed", 10)
    benchmark_df = items(
        spark,
        [
            (10, question),
            (10, question),
            (9, question),
            (None, null_id_text),
            (1, None),
            (2, "?!"),
        ],
    )
    nine_words = " ".join(question.split()[:9])
    rows = [
        *[(1, f"so: {question}; again {question}")] * 2,
        *(
            (None, null_id_text),
            (2, None),
            (3, ""),
            (1, nine_words),
            (4, f"{prose('long', 150_000)} {question}"),
        ),
    ]
    docs_df = make_documents_df(spark, rows)
    assert collect_multiset(
        contamination(docs_df, benchmark_df), "doc_id", "n_words", "spans", "item_ids"
    ) == Counter(
        [
            *[(1, 30, ((1, 15), (16, 30)), (9, 10))] * 2,
            *(
                (None, 10, ((0, 10),), ()),
                (2, 0, (), ()),
                (3, 0, (), ()),
                (1, 9, (), ()),
            ),
            (4, 150_014, ((150_000, 150_014),), (9, 10)),
        ]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        [(2, None), (3, ""), (1, nine_words)]
    )


def test_matches_across_block_boundaries_and_lowercases_only_ascii(spark):
    question = f"É {prose('question', 9)}"
    essay_words = prose("essay", 1_100).split()
    benchmark = [(1, question), (2, " ".join(essay_words))]
    docs = [
        (offset, f"{prose(offset, offset)} {question} end")
        for offset in range(500, 515)
    ]
    docs += [
        (-start, " ".join(essay_words[start : start + 10])) for start in range(500, 515)
    ]
    docs += [(1, question.replace("a", "A")), (2, question.lower())]
    report_df = contamination(make_documents_df(spark, docs), items(spark, benchmark))
    actual = collect_multiset(report_df, "doc_id", "n_words", "n_hit", "item_ids")
    assert actual == Counter(reference_contamination(docs, benchmark, 10))
    assert [doc_id for doc_id, _, n_hit, _ in actual if n_hit != 10] == [2]


def test_handles_empty_inputs(spark):
    assert (
        contamination(
            make_documents_df(spark, []), items(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert collect_multiset(
        contamination(make_documents_df(spark, [(1, "a b")]), items(spark, [])),
        "n_words",
        "n_hit",
    ) == {(2, 0): 1}


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_contamination(spark, data_dir),
        queries.CONTAMINATION_SQL,
        data_dir,
    )


def test_plan_has_no_python_operators_or_cross_joins(spark, data_dir, plans_of):
    plans = plans_of(queries.benchmark_contamination, spark, data_dir)
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


def test_common_preamble_does_not_cause_join_explosion(spark):
    preamble = prose("preamble", 11)
    benchmark = [
        (item_id, f"{preamble} question {item_id}") for item_id in range(1_000)
    ]
    docs = [(1, f"{preamble} again " * 1_000)]
    report_df = contamination(make_documents_df(spark, docs), items(spark, benchmark))
    assert collect_multiset(
        report_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == Counter(reference_contamination(docs, benchmark, 10))

    benchmark_index = decontamination._Benchmark.of(
        items(spark, benchmark), 10, 1 << 20
    )
    shared_ngrams_df = benchmark_index.shared_windows(
        benchmark_index.hits(select_keyed_texts(make_documents_df(spark, docs)))
    )
    assert (
        shared_ngrams_df.count() + benchmark_index.owners(shared_ngrams_df).count()
        < 10_000
    )
