"""Tests for line-level and passage-level deduplication."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, spark_partition_id, when

from forecourt.llm import queries
from forecourt.llm.line_dedup import remove_repeated_lines
from forecourt.llm.occurrences import find_duplicate_occurrences, select_ranked_texts
from forecourt.llm.passage_dedup import (
    Segmenter,
    remove_repeated_passages,
    find_duplicate_passages,
)
from tests.llm.texts import collect_multiset, make_documents_df, prose, read_sample_rows
from tests.tuning import settings


def reference_line_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (index, stripped)
            for index, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        for window in zip(non_blank_lines, non_blank_lines[1:], non_blank_lines[2:]):
            indices, content = zip(*window)
            if content in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        ), len(removed_indices)


def find_repeated_line_words(text, seen):
    """Return the word positions in runs of already ``seen`` lines that total at least 25 words or the whole text."""
    words = tuple(text.casefold().split())
    duplicate_positions = set(range(len(words))) if words in seen else set()
    start = 0
    stop = 0
    for line in filter(
        None, (tuple(line.split()) for line in text.casefold().split("\n"))
    ):
        stop += len(line)
        if line not in seen:
            start = stop
        elif stop - start >= min(25, len(words)):
            duplicate_positions.update(range(start, stop))
        seen.add(line)
    seen.add(words)
    return duplicate_positions


class TestLines:
    def test_removes_duplicate_windows_and_merges_spans(self, spark, at_any_size):
        rows = [
            (1, "a\nb\nc\nd\ne"),
            (2, "x\n a\r\n\nb\nc\nd\ny\nc\nd\ne"),
            (3, "a\nb\nlone pair\nA\nB\nC"),
            (4, "z\nz\nz\nz\nz"),
            *[(5, "p\nq\nr")] * 2,
            (None, "p\nq\nr\n"),
            *((6, None), (7, ""), (8, "\n\n\n\n\n")),
        ]
        deduped_df = remove_repeated_lines(make_documents_df(spark, rows))
        assert collect_multiset(
            deduped_df, "doc_id", "text", "n_lines", "removed"
        ) == Counter(
            [
                (1, "a\nb\nc\nd\ne", 5, ()),
                (2, "x\ny", 10, ((1, 6), (7, 10))),
                (3, rows[2][1], 6, ()),
                (4, "z", 5, ((1, 5),)),
                *((5, "p\nq\nr", 3, ()), (5, "", 3, ((0, 3),))),
                (None, "", 4, ((0, 3),)),
                *((6, "", 0, ()), (7, "", 0, ()), (8, "\n\n\n\n\n", 6, ())),
            ]
        )

    def test_rank_takes_precedence_over_doc_id(self, spark):
        rows = [
            (1, "a\nb\nc", None),
            (2, "a\nb\nc", "late"),
            (4, "a\nb\nc", "early"),
            (3, "a\nb\nc", "early"),
        ]
        deduped_df = remove_repeated_lines(
            make_documents_df(spark, rows), rank="source"
        )
        assert collect_multiset(deduped_df, "doc_id", "n_removed") == Counter(
            [(1, 3), (2, 3), (3, 0), (4, 3)]
        )

    def test_matches_reference_on_random_and_long_texts(self, spark):
        rng = Random(5)
        rows = [
            (doc_id, "\n".join(rng.choices([*"abcdefg", "", " a"], k=doc_id % 15)))
            for doc_id in range(200)
        ]
        long_text = "\n".join(map(str, range(60_000)))
        rows += [(200, long_text), (201, long_text.replace("000\n", "000\nbreak\n"))]
        deduped_df = remove_repeated_lines(make_documents_df(spark, rows))
        assert collect_multiset(deduped_df, "doc_id", "text", "n_removed") == Counter(
            reference_line_dedup(rows)
        )

    def test_query_matches_reference(self, spark, data_dir):
        expected = Counter(
            reference_line_dedup(
                read_sample_rows(data_dir, "documents", "doc_id", "text")
            )
        )
        assert (
            collect_multiset(
                queries.line_dedup(spark, data_dir), "doc_id", "text", "n_removed"
            )
            == expected
        )


class TestPassages:
    def test_keeps_first_occurrence_of_normalised_lines(self, spark, at_any_size):
        rows = [
            (2, "🚗 new\n  Große  Straße\t\nend\nend\ngrosse strasse"),
            (1, "short\nGROSSE STRASSE"),
            *[(3, "one two\nOne two\nshort")] * 2,
            *((None, "one two"), (4, None), (5, "")),
        ]
        docs_df = make_documents_df(spark, rows)
        segmenter = Segmenter(min_words=2, passage_words=None)
        assert collect_multiset(
            remove_repeated_passages(docs_df, segmenter),
            "doc_id",
            "text",
            "n_removed_chars",
            "removed",
        ) == Counter(
            [
                (2, "🚗 new\n  end\n", 33, ((8, 23), (27, 45))),
                (1, "short\nGROSSE STRASSE", 0, ()),
                *((3, "one two\n", 13, ((8, 21),)), (3, "", 21, ((0, 21),))),
                *((None, "", 7, ((0, 7),)), (4, "", 0, ()), (5, "", 0, ())),
            ]
        )

    def test_removes_short_lines_only_in_long_runs_or_as_whole_text(self, spark):
        a, b, c, d = (
            prose(seed, n_words) for seed, n_words in enumerate((12, 12, 1, 5))
        )
        cases = [
            (f"{a}\none\n{b}\ntwo\n{c}", None),
            (f"three\n{a}\n\n{b}\n{c}\nfour", "three\nfour"),
            (f"five\n{a}\n{b}\nsix\n{c}", None),
            (f"{d}\nseven", None),
            (f"{d}\nseven", ""),
            (f"{d} seven", ""),
            (f"{c}\n{d}", ""),
        ]
        deduped_df = remove_repeated_passages(
            make_documents_df(spark, enumerate(text for text, _ in cases))
        )
        expected = enumerate(
            text if deduped_text is None else deduped_text
            for text, deduped_text in cases
        )
        assert collect_multiset(deduped_df, "doc_id", "text") == Counter(expected)

    def test_finds_duplicate_paragraphs_in_rank_order(self, spark):
        rows = [
            (1, "a b\nc\n \nd", "second"),
            (2, "x\n\na\nb c\n\nd e", "first"),
            (0, "a b c", None),
        ]
        duplicates_df = find_duplicate_passages(
            make_documents_df(spark, rows),
            Segmenter("paragraph", 1, None),
            rank="source",
        )
        assert collect_multiset(
            duplicates_df, "doc_id", "start", "end", "first_doc_id"
        ) == Counter([(1, 0, 5, 2), (0, 0, 5, 2)])

    @given(
        st.lists(st.text("ab", min_size=1, max_size=2), min_size=7, max_size=7),
        *[st.text("ab \n ")] * 4,
    )
    def test_texts_with_long_common_passage_share_a_segment(self, words, a, b, c, d):
        segmenter = Segmenter(min_words=3, passage_words=7)
        first = segmenter.of(f"{a} {' '.join(words)} {b}")[2]
        second = segmenter.of(f"{c} {'\n'.join(words).upper()} {d}")[2]
        assert set(first) & set(second)

    def test_removes_only_duplicate_passage_within_long_line(self, spark):
        passage = prose("shared", 50)
        prefixes = [prose(seed, 30) for seed in range(40)] + [prose("long", 200_000)]
        rows = [(i, f"{prefix} {passage} end{i}") for i, prefix in enumerate(prefixes)]
        rows.append((99, prose("clean", 500)))
        deduped_by_id = {
            row.doc_id: row
            for row in remove_repeated_passages(
                make_documents_df(spark, rows)
            ).collect()
        }
        for doc_id, text in rows:
            if doc_id in (0, 99):
                assert (deduped_by_id[doc_id].text, deduped_by_id[doc_id].removed) == (
                    text,
                    [],
                )
            else:
                ((start, end),) = deduped_by_id[doc_id].removed
                assert text[start:end].strip() == passage
                assert deduped_by_id[doc_id].text == text[:start] + text[end:]

    def test_removes_overlapping_passages_completely(self, spark, at_any_size):
        rng = Random(7)
        rows = [
            (doc_id, " ".join(rng.choices("abc", k=rng.randint(12, 60))))
            for doc_id in range(400)
        ]
        deduped_df = remove_repeated_passages(
            make_documents_df(spark, rows), Segmenter(min_words=6, passage_words=10)
        )
        removed_spans = dict(deduped_df.select("doc_id", "removed").collect())
        seen = set()
        for doc_id, text in rows:
            words = text.split()
            duplicate_positions = {6: set(), 10: set()}
            for size, positions in duplicate_positions.items():
                for start in range(len(words) - size + 1):
                    if (ngram := tuple(words[start : start + size])) in seen:
                        positions.update(range(start, start + size))
                    seen.add(ngram)
            removed_positions = {
                offset // 2
                for start, end in removed_spans[doc_id]
                for offset in range(start, end)
            }
            assert (
                duplicate_positions[10] <= removed_positions <= duplicate_positions[6]
            )

    def test_query_removes_all_long_duplicates_and_no_unique_text(
        self, spark, data_dir
    ):
        deduped_by_id = {
            row.doc_id: row for row in queries.passage_dedup(spark, data_dir).collect()
        }
        seen, seen_lines = set(), set()
        for doc_id, text in sorted(
            read_sample_rows(data_dir, "documents", "doc_id", "text")
        ):
            words = text.casefold().split()
            duplicate_positions = {25: set(), 50: set()}
            for size, positions in duplicate_positions.items():
                for start in range(len(words) - size + 1):
                    if (ngram_hash := hash(tuple(words[start : start + size]))) in seen:
                        positions.update(range(start, start + size))
                    seen.add(ngram_hash)
            spans = deduped_by_id[doc_id].removed
            removed_positions = {
                position
                for start, end in spans
                for position in range(
                    len(text[:start].split()), len(text[:end].split())
                )
            }
            duplicate_line_positions = find_repeated_line_words(text, seen_lines)
            assert (
                removed_positions <= duplicate_positions[25] | duplicate_line_positions
            )
            assert (
                removed_positions >= duplicate_positions[50] | duplicate_line_positions
            )

    def test_segmenter_rejects_invalid_settings(self):
        for invalid_kwargs in ({"kind": "page"}, {"min_words": 0}, {"min_words": 60}):
            with pytest.raises(ValueError):
                Segmenter(**invalid_kwargs)


def test_skewed_segment_is_spread_across_partitions(spark, unmerged):
    text = when(col("id") % 3 == 1, "the same").otherwise(concat_ws(" ", "id", "id"))
    docs_df = spark.range(6_000).select(col("id").alias("doc_id"), text.alias("text"))
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        duplicates_df = find_duplicate_passages(
            docs_df, Segmenter(min_words=2, passage_words=None)
        )
        duplicates = duplicates_df.select(
            "doc_id", "first_doc_id", spark_partition_id()
        ).collect()
        segments_df = select_ranked_texts(docs_df, None).selectExpr(
            "rank", "row", "0 AS start", "1 AS end", "text AS digest"
        )
        partition_counts = collect_multiset(
            find_duplicate_occurrences(segments_df).select(spark_partition_id())
        )
    assert 4 * max(partition_counts.values()) < partition_counts.total()
    assert sorted(row[:2] for row in duplicates) == [
        (doc_id, 1) for doc_id in range(4, 6_000, 3)
    ]
    assert 4 * max(
        Counter(partition_id for _, _, partition_id in duplicates).values()
    ) < len(duplicates)


@pytest.mark.parametrize("operator", [remove_repeated_lines, remove_repeated_passages])
def test_handles_empty_input(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
