"""Tests for personal data (PII) detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

from pyspark.sql.functions import inline

import pytest

from forecourt.llm import queries
from forecourt.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.texts import collect_multiset, make_documents_df, prose, read_sample_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            is_valid = {
                "email": True,
                "ip": all(int(part) <= 255 for part in re.findall("[0-9]+", match[0])),
                "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if is_valid[kind]:
                yield kind, *match.span()


def detect_spans(docs_df, *args, **options):
    return find_personal_data(docs_df, *args, **options).select(
        "doc_id", inline("spans")
    )


def count_detected_values(spark, texts, *args, **options):
    spans = (
        detect_spans(make_documents_df(spark, enumerate(texts)), *args, **options)
        .where("NOT by_form")
        .collect()
    )
    assert all(
        texts[span.doc_id][span.start : span.end] == span.value for span in spans
    )
    return Counter((span.kind, span.value) for span in spans)


def test_pattern_detection_matches_reference_regexes(spark):
    rng = Random(4)
    parts = [
        *"ab_%+-..@@  ()\né🚗",
        "0",
        "12",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "a@b.c",
        "+1 (555) ",
        "4111111111111111",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=doc_id % 40))) for doc_id in range(2_000)
    ]
    expected = Counter(
        (doc_id, *span) for doc_id, text in rows for span in reference_spans(text)
    )
    assert {kind for _, kind, _, _ in expected} == set(REFERENCE_PATTERNS)
    spans_df = detect_spans(
        make_documents_df(spark, rows),
        bootstrap=BootstrapConfig(min_confidence=0.1, max_rounds=1),
    )
    assert (
        collect_multiset(spans_df.where("by_form"), "doc_id", "kind", "start", "end")
        == expected
    )

    regex_positions = {
        (doc_id, offset)
        for doc_id, _, start, end in expected
        for offset in range(start, end)
    }
    bootstrapped_spans = collect_multiset(
        spans_df.where("NOT by_form"), "doc_id", "start", "end"
    )
    assert bootstrapped_spans and not any(
        (doc_id, offset) in regex_positions
        for doc_id, start, end in bootstrapped_spans
        for offset in range(start, end)
    )


def test_bootstrap_iteratively_discovers_identifiers_from_context(spark, at_any_size):
    local_numbers = [f"0555 01{i}0" for i in range(8)]
    texts = [f"{prose(i, 5)}. Call me on +1 555 010 {1000 + i}\n" for i in range(80)]
    texts += [
        f"{prose(number, 3)}, call me on {number}\nor fax: {number}"
        for number in local_numbers
    ]
    texts += [
        "fax: 0777/12345",
        "unrelated\n0777/12345",
        "weighing 1234567 tons",
        "call me on Monday",
        "call me on 7",
    ]
    assert count_detected_values(spark, texts) == {
        ("phone", number): 2 for number in [*local_numbers, "0777/12345"]
    }
    assert count_detected_values(
        spark, texts, bootstrap=BootstrapConfig(max_rounds=1)
    ) == {("phone", number): 2 for number in local_numbers}


def test_bootstrap_learns_from_custom_seeds_but_not_duplicates_or_ambiguous_contexts(
    spark,
):
    texts = ["write to one@example.com"] * 50 + ["write to user_1234"]
    texts += [
        f"see {value}"
        for i in range(20)
        for value in (f"m{i}@example.com", f"10.0.0.{i}")
    ]
    texts += ["see page_1234", *(f"customer no. KD-{7000 + i}" for i in range(11))]
    seeds_df = spark.createDataFrame(
        [(f"KD-{7000 + i}", "customer") for i in range(10)], ["value", "kind"]
    )
    assert count_detected_values(spark, texts, seeds_df) == {
        ("customer", f"KD-{7000 + i}"): 1 for i in range(11)
    }


def test_context_is_penalised_for_non_identifiers_but_not_unknown_identifiers(spark):
    unknown_numbers = [f"0555 {10_000 + i}" for i in range(1_000)]
    context = "pneumonoultramicroscopicsilicovolcanoconiosisinformationline"
    texts = [
        f"{context} {value}"
        for value in (*unknown_numbers, *(f"+1 555 010 {1000 + i}" for i in range(100)))
    ]
    texts += [f"the {prose(i, 1)}; " * 20 + f"the m{i}@example.com" for i in range(50)]
    assert count_detected_values(spark, [*texts, "the version_1234"]) == {
        ("phone", value): 1 for value in unknown_numbers
    }


def test_bootstrap_matches_reference_on_long_context_chain(spark):
    rng = Random(1)
    layers = [[f"m{i}@example.com" for i in range(10)]]
    layers += [
        [f"user_{layer}_{i}" for i in range(rng.randint(8, 12))] for layer in range(8)
    ]
    values_by_context = {
        f"cue{'abcdefgh'[step]}": layers[step] + layers[step + 1] for step in range(8)
    }
    values_by_context |= {
        "host": [*(f"10.0.0.{n}" for n in range(6)), "node_001"],
        "few": [*layers[3][:4], "stray_01"],
    }
    values_by_context |= {
        "either": [*values_by_context["host"], *layers[0], "stray_02"]
    }

    labels = {value: (1.0, "email") for value in layers[0]} | {
        value: (1.0, "ip") for value in values_by_context["host"][:6]
    }
    seeds, previous_labels = set(labels), {}
    while previous_labels.keys() != labels.keys():
        previous_labels = dict(labels)
        for values in values_by_context.values():
            scores_by_kind = defaultdict(list)
            for confidence, kind in filter(None, map(previous_labels.get, values)):
                scores_by_kind[kind].append(confidence)
            for kind, scores in scores_by_kind.items():
                confidence = sum(scores) / (sum(map(sum, scores_by_kind.values())) + 2)
                if confidence >= 0.7 and len(scores) >= 5:
                    labels |= {
                        value: max((confidence, kind), labels.get(value, (0, "")))
                        for value in values
                    }

    texts = [
        f"{context} {value}"
        for context, values in values_by_context.items()
        for value in values
    ]
    spans = (
        detect_spans(make_documents_df(spark, enumerate(texts)))
        .where("NOT by_form")
        .collect()
    )
    assert (
        {span.value for span in spans}
        == labels.keys() - seeds
        > {*layers[8], "node_001"}
    )
    assert all(
        (span.confidence, span.kind) == pytest.approx(labels[span.value])
        for span in spans
    )


def test_handles_edge_case_rows(spark):
    pathological_rows = [
        (5, "1 " * 300_000),
        (6, "a" * 600_000 + "1"),
        (7, "a." * 200_000 + "1"),
        (8, "9" * 300_000),
    ]
    rows = [
        *[(1, "é a@b.c 1.1.1.1 d@e.f")] * 2,
        (None, "+49 30 123456"),
        (2, None),
        (3, ""),
        *pathological_rows,
    ]
    docs_df = make_documents_df(
        spark, [*rows, (4, "x@y" + ".z" * 50_000), (9, "a@b.c, " * 5_000)]
    )
    assert collect_multiset(
        find_personal_data(docs_df), "doc_id", "spans.kind", "spans.end"
    ) == Counter(
        [
            *[(1, ("email", "email", "ip"), (7, 21, 15))] * 2,
            (None, ("phone",), (13,)),
            *((doc_id, (), ()) for doc_id in (2, 3, 5, 6, 7, 8)),
            (4, ("email",), (100_003,)),
            (9, ("email",) * 5_000, tuple(range(5, 35_000, 7))),
        ]
    )


def test_handles_empty_input(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_query_reports_all_regex_spans(spark, data_dir):
    rows_by_doc_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, data_dir).collect()
    }
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        spans, row = list(reference_spans(text)), rows_by_doc_id.pop(doc_id)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert [
            span for span in row.spans.split(",") if span in formatted_spans
        ] == formatted_spans
    assert not rows_by_doc_id


def test_plan_has_no_python_operators_or_cross_joins(spark, data_dir, plans_of):
    plans = plans_of(queries.personal_data_spans, spark, data_dir)
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
