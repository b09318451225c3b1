"""Tests for the conversation prefix trie. All chat turns are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from forecourt.llm import conversation_trie
from forecourt.llm.conversation_trie import ConversationTrie, hash_terminal_ids
from tests.llm.texts import CONFLICTING_COLUMNS, collect_multiset

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
    "ends_sha256",
)


def make_turns_df(spark, rows):
    fields = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(fields.items())
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in (*CONFLICTING_COLUMNS, "path", "top", "symbol", "key")
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def flatten_conversations(conversations):
    return [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]


def reference_trie(conversations):
    """Compute the expected statistics for each trie node by enumerating all prefixes."""
    conv_ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = Counter()
    saved_bytes = Counter()
    nodes = []
    for prefix in sorted(conv_ids_by_prefix, key=len, reverse=True):
        ids = conv_ids_by_prefix[prefix]
        leaf_counts[prefix] += not children[prefix]
        if prefix:
            saved_bytes[prefix] += (len(ids) - 1) * len(prefix[-1][1].encode())
            leaf_counts[prefix[:-1]] += leaf_counts[prefix]
            saved_bytes[prefix[:-1]] += saved_bytes[prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(ids),
            len(children[prefix]),
            leaf_counts[prefix],
            saved_bytes[prefix],
        )
        parent_conv_id = conv_ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_conv_id,
                *counts,
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return Counter(nodes)


def collect_node_stats(trie):
    nodes_df = trie.nodes().join(hash_terminal_ids(trie.ends), "node_id", "left")
    return collect_multiset(
        nodes_df.fillna({"ends_sha256": sha256().hexdigest()}), *NODE_COLUMNS
    )


def branching(seed, count, max_new_turns):
    """Generate conversations that each extend a prefix of an earlier one; many are duplicates or prefixes of others."""
    rng, conversations = Random(seed), [[]]
    for _ in range(count):
        base = rng.choice(conversations)
        prefix = base[: rng.choice([len(base), rng.randint(0, len(base))])]
        n_new_turns = rng.choice([0, 1, rng.randint(0, max_new_turns)])
        conversations.append(
            prefix
            + [
                (rng.choice("ua"), rng.choice(["", "é", "yes"]))
                for _ in range(n_new_turns)
            ]
        )
    return dict(zip(rng.sample(range(-count, 3 * count), count + 1), conversations))


def test_trie_matches_reference(spark, unmerged):
    conversations = branching(1, 400, 40)
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = ConversationTrie.build(
        make_turns_df(spark, flatten_conversations(conversations)), ids_df, growth=4
    )
    assert collect_node_stats(trie) == reference_trie(conversations)

    stored_nodes_df = trie.nodes().filter("depth = 0 OR n_ends > 0 OR n_children > 1")
    assert trie.compacted.count() == stored_nodes_df.count() < trie.nodes().count() / 3


def test_short_segments_preserve_node_stats(spark, as_if_large, unmerged):
    conversations = branching(3, 300, 25)
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = ConversationTrie.build(
        make_turns_df(spark, flatten_conversations(conversations)), ids_df, leg_turns=3
    )
    assert collect_node_stats(trie) == reference_trie(conversations)
    assert dict(
        trie.nodes().filter("n_ends > 0").select("node_id", "n_ends").collect()
    ) == Counter(node_id for _, node_id in trie.ends.collect())


def test_common_prefix_and_duplicates_do_not_cause_skew(
    spark, as_if_large, unmerged, monkeypatch
):
    common_prefix = [("system", "be brief"), ("user", "hello")]
    conversations = {
        conv_id: [*common_prefix, ("assistant", f"answer {conv_id}")]
        for conv_id in range(3_000)
    }
    conversations |= {conv_id: common_prefix for conv_id in range(3_000, 9_000)}
    original_insert = conversation_trie._insert
    max_group_sizes = []

    def spy_insert(nodes, located_df):
        group_sizes_df = located_df.groupBy(
            conversation_trie._digest_at(col("top") + 1)
        ).count()
        max_group_sizes.append(group_sizes_df.agg(F.max("count")).first()[0])
        return original_insert(nodes, located_df)

    monkeypatch.setattr(conversation_trie, "_insert", spy_insert)
    assert collect_node_stats(
        ConversationTrie.build(
            make_turns_df(spark, flatten_conversations(conversations))
        )
    ) == reference_trie(conversations)
    assert max(max_group_sizes) < 150


def test_search_finds_deepest_internal_ancestor(spark):
    conversations = list(branching(2, 500, 70).values())
    indexed_convs = dict(enumerate(conversations[::2]))
    query_convs = dict(enumerate(conversations))
    handle_lookups = conversation_trie._build_handle_lookups(
        ConversationTrie.build(
            make_turns_df(spark, flatten_conversations(indexed_convs))
        ).compacted
    )
    segments_df = conversation_trie._build_segments(
        make_turns_df(spark, flatten_conversations(query_convs)), None, 1024
    )
    located_df = conversation_trie._find_deepest_ancestors(
        segments_df.selectExpr("*", "1 AS n_ends", "conv_id AS first_end"),
        handle_lookups,
    )

    continuations = defaultdict(set)
    for turns in indexed_convs.values():
        for depth in range(len(turns) + 1):
            continuations[tuple(turns[:depth])].add(tuple(turns[depth : depth + 1]))
    assert len(handle_lookups) > 5
    assert dict(located_df.select("first_end", "top").collect()) == {
        conv_id: max(
            depth
            for depth in range(len(turns))
            if not depth or len(continuations[tuple(turns[:depth])]) > 1
        )
        for conv_id, turns in query_convs.items()
        if turns
    }


@pytest.mark.parametrize("leg_turns", [1, 1024])
def test_edge_case_conversations_round_trip(spark, leg_turns):
    long_text = "é" * 1_000_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, "first"),
        (2, 0, "", "first"),
        (2, 9, "user", long_text),
    ]
    rows += [
        (3, 0, "a", None),
        (3, 0, "a", None),
        (None, 7, "a", ""),
        (4, 0, "1:a", "b"),
        (5, 0, "1", "a:b"),
    ]
    rows += [
        (6, 0, "tie", "x"),
        (6, 0, "tie", "y"),
        (7, 3, "tie", "y"),
        (7, 3, "tie", "x"),
    ]
    trie = ConversationTrie.build(make_turns_df(spark, rows), leg_turns=leg_turns)
    nodes = {node.node_id: node for node in trie.nodes_with_texts().collect()}

    def reconstruct_turns(node):
        return (
            [*reconstruct_turns(nodes[node.parent_id]), (node.role, node.text)]
            if node.depth
            else []
        )

    terminals = {conv_id: nodes[node_id] for conv_id, node_id in trie.ends.collect()}
    assert reconstruct_turns(terminals[1]) == [("", "first"), ("user", long_text)]
    assert (terminals[1], terminals[1].saved_bytes) == (terminals[2], 2_000_000)
    assert (
        reconstruct_turns(terminals[3]),
        terminals[3].parent_id,
        terminals[None].conv_id,
    ) == ([("a", "")] * 2, terminals[None].node_id, 3)
    assert terminals[4] != terminals[5]
    assert terminals[6] == terminals[7] and sorted(reconstruct_turns(terminals[6])) == [
        ("tie", "x"),
        ("tie", "y"),
    ]
    assert len(nodes) == 9


@pytest.mark.parametrize("conv_ids", [[], [8, 10]])
def test_empty_turns_produce_at_most_a_root_node(spark, conv_ids):
    ids_df = spark.createDataFrame([(conv_id,) for conv_id in conv_ids], "conv_id long")
    assert collect_node_stats(
        ConversationTrie.build(make_turns_df(spark, []), ids_df)
    ) == reference_trie(dict.fromkeys(conv_ids, []))


@pytest.mark.parametrize("leg_turns, stored_nodes", [(60_000, 4), (1_000, 71)])
def test_long_conversations_compact_to_one_edge_per_segment(
    spark, leg_turns, stored_nodes
):
    turns_df = spark.range(120_000).selectExpr(
        "id % 2 AS conv_id", "id div 2 AS turn", "'user' AS role"
    )
    turns_df = turns_df.withColumn(
        "text", expr("if(turn < 50000, 'same', string(conv_id))")
    )
    trie = ConversationTrie.build(turns_df, leg_turns=leg_turns)
    assert trie.compacted.agg(F.count("*"), F.max(size("sizes"))).first() == (
        stored_nodes,
        leg_turns + 1,
    )
    assert trie.nodes().agg(
        F.count("*"), F.max("saved_bytes"), F.max("depth")
    ).first() == (70_001, 200_000, 60_000)
