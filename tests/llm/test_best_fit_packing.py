"""Tests for packing whole documents with linear grouping and best-fit bin packing."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from random import Random
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.best_fit_packing import pack_best_fit
from forecourt.llm.linear_grouping import (
    solve_configuration_lp,
    best_fit_decreasing,
    plan_bins,
    round_up_sizes,
)
from forecourt.llm.sequences import assemble_sequences
from forecourt.llm.tokens import Vocabulary, tokenizer_path
from tests.llm.test_tokens import as_bytes, reference_token_ids
from tests.llm.texts import collect_multiset, make_documents_df, prose, read_sample_rows

TOKENIZER_NAME = queries.TOKEN_FILE_TOKENIZER


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark, tokenizer_path(TOKENIZER_NAME), 2)


def count_packed_lengths(bin_groups):
    return sum(
        (
            Counter({length: group.bins})
            for group in bin_groups
            for length in group.lengths
        ),
        Counter(),
    )


def bins(bin_groups):
    return sum(group.bins for group in bin_groups)


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return Counter(bin_loads)


def reference_chunks(rows, max_length):
    for doc_id, text in rows:
        token_ids = reference_token_ids(TOKENIZER_NAME, text)
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -max_length))
        ):
            start = max(end - max_length, 0)
            yield doc_id, chunk_index, start, end - start, as_bytes(
                token_ids[start:end]
            )


def get_sequence_lengths(chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


class TestPlan:
    @settings(deadline=None, max_examples=300)
    @given(
        st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**13)),
        st.integers(1, 40),
        st.sampled_from([0.01, 0.25, 0.5]),
    )
    def test_assigns_each_chunk_once_within_bin_capacity(
        self, counts, num_groups, small_fraction
    ):
        bin_groups = plan_bins(counts, 60, num_groups, small_fraction)
        assert count_packed_lengths(bin_groups) == counts
        assert all(
            group.bins > 0 and 0 < sum(group.lengths) <= 60 for group in bin_groups
        )

    @given(st.lists(st.integers(1, 30), max_size=60))
    def test_grouped_best_fit_matches_per_chunk_reference(self, lengths):
        bin_loads = Counter(
            sum(group.lengths)
            for group in best_fit_decreasing([], Counter(lengths), 30)
            for _ in range(group.bins)
        )
        assert bin_loads == reference_best_fit(lengths, 30)

    def test_groups_have_equal_counts_and_round_up_to_longest_chunk(self):
        groups = round_up_sizes({9: 1, 8: 4, 7: 2, 5: 1, 4: 1}, 3)
        assert {size: list(members) for size, members in groups.items()} == {
            9: [(9, 1), (8, 2)],
            8: [(8, 2), (7, 1)],
            7: [(7, 1), (5, 1), (4, 1)],
        }

    @pytest.mark.parametrize("seed", range(5))
    def test_is_near_optimal_when_perfect_packing_exists(self, seed):
        exact_fits = [
            sizes
            for sizes in combinations_with_replacement(range(26, 50), 3)
            if sum(sizes) == 100
        ]
        demand = Counter(
            size
            for sizes in Random(seed).choices(exact_fits, k=20)
            for size in sizes * 1_000
        )
        assert (
            20_000 - len(demand) <= bins(solve_configuration_lp(demand, 100)) <= 20_000
        )
        assert bins(plan_bins(demand, 100, 60, 0.25)) <= 20_003

    def test_configuration_lp_outperforms_best_fit_on_worst_case_input(self):
        counts = {510: 6 * 10**9, 270: 6 * 10**9, 260: 6 * 10**9, 230: 12 * 10**9}
        assert (
            bins(best_fit_decreasing([], counts, 1000)),
            bins(plan_bins(counts, 1000, 5, 0.2)),
        ) == (11 * 10**9, 9 * 10**9)

    def test_plan_size_is_bounded_for_large_corpus(self):
        rng = Random(0)
        counts = {
            length: rng.randint(10**9, 10**10) // (length + 300)
            for length in range(1, 1025)
        }
        bin_groups = plan_bins(counts, 1024, 256, 0.25)
        assert len(bin_groups) < 3 * 1024
        assert (
            bins(bin_groups)
            < (1 + 1 / 256)
            * sum(length * count for length, count in counts.items())
            / 1024
        )


def test_splits_only_oversized_documents_and_round_trips_edge_cases(
    spark, vocabulary, at_any_size
):
    rows = [(doc_id, prose(doc_id, doc_id % 25)) for doc_id in range(150)] + [
        (200, "the same")
    ] * 80
    rows += [
        (201, None),
        (202, ""),
        (None, "no id"),
        (203, prose("long", 30_000)),
        (204, " a" * 63),
        (205, " a" * 64),
    ]
    chunks_df = pack_best_fit(
        make_documents_df(spark, rows).repartition(4), vocabulary, 64, groups=8
    )
    assert collect_multiset(
        chunks_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(reference_chunks(rows, 64))
    assert max(get_sequence_lengths(chunks_df.collect())) == 64

    sequences = assemble_sequences(chunks_df, 64, pad_id=7).collect()
    assert Counter(reference_chunks(rows, 64)) == Counter(
        (*chunk[:4], row.ids[4 * chunk.offset :][: 4 * chunk.length])
        for row in sequences
        for chunk in row.pieces
    )
    for row in sequences:
        assert row.ids[4 * row.n_tokens :] == as_bytes(
            [7] * (64 - row.n_tokens) * (row.n_tokens.bit_count() > 1)
        )


def test_empty_input_returns_no_chunks_and_invalid_settings_raise(spark, vocabulary):
    assert pack_best_fit(make_documents_df(spark, []), vocabulary).collect() == []
    with pytest.raises(ValueError, match="must be positive"):
        pack_best_fit(make_documents_df(spark, []), vocabulary, groups=0)


def test_query_packs_each_token_once_with_near_optimal_sequence_count(spark, data_dir):
    chunks = queries.best_fit_packing(spark, data_dir).collect()
    expected = reference_chunks(
        read_sample_rows(data_dir, "documents", "doc_id", "text"), 1024
    )
    assert Counter(chunk[:5] for chunk in chunks) == Counter(
        (*chunk[:4], crc32(chunk[4])) for chunk in expected
    )
    sequence_lengths = get_sequence_lengths(chunks)
    assert (
        max(sequence_lengths) == 1024
        and len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 1024
    )
