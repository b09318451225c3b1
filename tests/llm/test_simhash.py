"""Tests for SimHash fingerprints and near-duplicate search, checked against brute force."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from forecourt.llm import pigeonhole, queries
from forecourt.llm.pigeonhole import (
    SearchPlan,
    allocate_thresholds,
    partition_bits,
    plan_search,
    find_spanning_edges,
)
from forecourt.llm.simhash import drop_near_duplicates, near_duplicates, simhash
from tests.llm.texts import collect_multiset, make_documents_df, prose, read_sample_rows

ALL_BITS = (1 << 64) - 1


def reference_simhash(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_clustered_fingerprints():
    """Generate random fingerprints, chains with steps near the distance threshold, and one dense cluster."""
    rng = Random(1)
    fingerprints = {0, ALL_BITS, 1 << 63, *(rng.getrandbits(64) for _ in range(100))}
    for fingerprint in list(fingerprints):
        for _ in range(6):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add(fingerprint)
    centre = rng.getrandbits(64)
    varying_bits = rng.sample(range(64), 15)
    return fingerprints | {
        centre ^ sum(1 << bit for bit in varying_bits if rng.random() < 0.5)
        for _ in range(400)
    }


def make_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(sorted(fingerprints), np.uint64).view(np.int64)}
        )
    )


def assert_components_match_all_pairs(spark, fingerprints, max_distance):
    edge_rows = find_spanning_edges(
        make_fingerprints_df(spark, fingerprints), max_distance, tile_size=8
    ).collect()
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    actual_edges = [(left & ALL_BITS, right & ALL_BITS) for left, right in edge_rows]
    assert reference_connected_components(
        fingerprints, actual_edges
    ) == reference_connected_components(fingerprints, expected_edges)


@given(st.text(" \t\n\v\f\r\x1c aAbÉé🚗", max_size=30), st.integers(1, 4))
def test_simhash_matches_reference(text, shingle_size):
    assert simhash(text.encode(), shingle_size) & ALL_BITS == reference_simhash(
        text, shingle_size
    )


def test_simhash_counts_all_shingles_in_long_text():
    text = "again " * 70_000 + "and then " * 36_000
    assert (
        simhash(text.encode(), 3) & ALL_BITS
        == reference_simhash(text)
        != reference_simhash("again " * 9)
    )


def test_shingle_hash_matches_spark_xxhash64(spark):
    assert spark.range(1).select(xxhash64(lit("été à pied"))).first()[0] == simhash(
        "été à PIED".encode(), 3
    )


@given(st.integers(1, 4), st.integers(0, 4), st.integers(0, 99))
def test_threshold_allocation_is_valid_and_minimises_cost(
    num_partitions, max_distance, seed
):
    costs = (
        np.random.default_rng(seed)
        .integers(0, 50, (num_partitions, max_distance + 2, 3))
        .cumsum(axis=1)
    )
    thresholds, total_costs = allocate_thresholds(list(costs), max_distance)
    valid_allocations = [
        t
        for t in product(range(-1, max_distance + 1), repeat=num_partitions)
        if sum(t) == max_distance - num_partitions + 1
    ]
    for query in range(3):
        allocation_costs = {
            allocation: sum(
                costs[i, threshold + 1, query] for i, threshold in enumerate(allocation)
            )
            for allocation in valid_allocations
        }
        assert (
            allocation_costs[tuple(thresholds[:, query])]
            == total_costs[query]
            == min(allocation_costs.values())
        )


def test_partition_bits_groups_correlated_bits():
    bit_groups = np.arange(64) % 4
    partitions = partition_bits(
        np.where(bit_groups[:, None] == bit_groups, -0.8, 0.01), 4
    )
    assert sorted(map(sorted, partitions)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_search_plan_skips_skewed_bit_partition(spark):
    rng = Random(2)
    # A third of the fingerprints share their top 22 bits.
    fingerprints = [rng.getrandbits(64) >> 22 * (i % 3 == 0) for i in range(30_000)]
    plan = plan_search(make_fingerprints_df(spark, fingerprints), 2)
    thresholds = plan.thresholds(np.array(fingerprints, np.uint64).view(np.int64))
    assert (np.sort(thresholds[:3, ::3], axis=0).T == [-1, 0, 1]).all()
    assert (thresholds[:3, 1::3] == 0).mean() > 0.99


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_components_match_brute_force(spark, unmerged, max_distance):
    assert_components_match_all_pairs(
        spark, make_clustered_fingerprints(), max_distance
    )


def test_components_match_brute_force_with_inaccurate_cost_estimates(
    spark, unmerged, monkeypatch
):
    costs = np.random.default_rng(0).random((2, 4, 1 << 14)).cumsum(axis=1) * 70_000
    plan = SearchPlan(2, [tuple(range(0, 64, 2)), tuple(range(1, 64, 2))], list(costs))
    monkeypatch.setattr(pigeonhole, "plan_search", lambda *_: plan)
    fingerprints = make_clustered_fingerprints()
    allocations = set(
        map(
            tuple,
            plan.thresholds(
                np.array(list(fingerprints), np.uint64).view(np.int64)
            ).T.tolist(),
        )
    )
    assert allocations == {
        (-1, 2, -1),
        (0, 1, -1),
        (1, 0, -1),
        (2, -1, -1),
        (-1, -1, 2),
    }
    assert_components_match_all_pairs(spark, fingerprints, 2)


def test_deduplication_handles_edge_case_rows(spark, as_if_large):
    long_text = prose("long", 100_000)
    rows = [
        (5, None),
        (4, ""),
        (6, " \n"),
        (None, "A b"),
        (8, "a B"),
        (8, "a B"),
        (8, "other"),
        (None, "alone"),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (2, long_text), (1, long_text + " more")]
    )
    assert collect_multiset(
        near_duplicates(docs_df), "doc_id", "component_id"
    ) == Counter(
        [
            (5, 4),
            (4, 4),
            (6, 4),
            (None, 8),
            (8, 8),
            (8, 8),
            (8, 8),
            (None, None),
            (2, 1),
            (1, 1),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(4, ""), (8, "a B"), (8, "other"), rows[-1], (1, long_text + " more")]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_documents_df(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in component_ids.items()
    )
    assert (
        collect_multiset(
            queries.simhash_groups(spark, data_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
