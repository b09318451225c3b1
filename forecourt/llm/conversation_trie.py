"""Prefix trie over conversations, identifying shared prefixes that a trainer or cache only needs to process once.

The structure is a z-fast trie (Belazzougui, Boldi and Vigna, "Dynamic z-fast tries", 2010) whose symbols are turns.
Only *compacted* nodes are stored: those where conversations branch or end. Each is looked up by its *handle*, the
digest of its prefix at the depth along its edge that has the most trailing zeros in binary. A fat binary search
over the handles finds each conversation's exit node, using one join per bit of the depth.

Distinct conversations are assigned by hash to geometrically growing batches and inserted batch by batch. Common
prefixes are therefore in the trie before most conversations are inserted, and few share an exit node. This limits
skew even if a third of them have the same prefix. Prefixes are compared by 128-bit digests; no text is shuffled.

A single conversation may hold a third of all turns, so each is split into *segments* of a fixed number of turns; most
have just one. Segments that follow the same prefix form a subtrie rooted at that prefix's node. All subtries are
built in the same passes, and no row ever holds more than one segment.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.arrays import let
from forecourt.llm.corpus import text_or_empty
from forecourt.llm.numbering import with_row_numbers
from forecourt.llm.tasks import to_arrow_table, map_rows
from forecourt.operators.joins import Lookup, left_join_lookups
from forecourt.sources.scratch import materialise, workspace
from forecourt.sources.sizes import row_bytes

_DIGEST_BYTES = 16
_ROOT_DIGEST = bytes(_DIGEST_BYTES)
_IDS_PER_CHUNK = 2_000


class _Node(NamedTuple):
    """A compacted node. ``path`` holds the digest of each prefix in its segment, and ``sizes`` their sizes in bytes.

    Depths and sizes are relative to the segment start, which follows ``base`` turns. ``top`` is the parent's depth.
    ``n_ends`` segments end here, ``n_onward`` of them have a next segment, and ``first_end`` is their smallest
    conversation id.
    """

    path: bytes
    sizes: list[int]
    base: int
    n_onward: int
    top: int
    is_inner: bool
    n_ends: int
    first_end: int | None

    @property
    def depth(self) -> int:
        return len(self.sizes) - 1


_PATH_FIELDS = [
    ("path", pa.binary()),
    ("sizes", pa.list_(pa.int64())),
    ("base", pa.int64()),
    ("n_onward", pa.int64()),
]
_SEGMENTS_SCHEMA = pa.schema([("conv_id", pa.int64()), *_PATH_FIELDS])
_BOUNDARIES_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "base": pa.int64(),
        "start": pa.binary(),
        "finish": pa.binary(),
        "n_onward": pa.int64(),
    }
)
_NODES_SCHEMA = pa.schema(
    [
        *_PATH_FIELDS,
        ("top", pa.int32()),
        ("is_inner", pa.bool_()),
        ("n_ends", pa.int64()),
        ("first_end", pa.int64()),
    ]
)


@dataclass(frozen=True)
class ConversationTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    Attributes:
        compacted: The root and the nodes where conversations branch or segments end.
        ends: Each ``conv_id`` with the ``node_id`` of its last turn.
        turns: The turns that the trie was built from.
    """

    compacted: DataFrame
    ends: DataFrame
    turns: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        growth: int = 32,
        leg_turns: int = 1024,
    ) -> ConversationTrie:
        """Build a trie from a table of ``conv_id``, ``turn``, ``role`` and ``text``.

        Turns are equal if their role and text match; nulls count as empty, and very long texts are hashed in full.
        Turns are ordered by ``turn``, nulls first, with ties broken by digest. Every row is a turn, including
        duplicates. Rows with a null id form one conversation, which is a node's smallest member only if it is the
        sole member. Other columns are ignored, and empty input produces a trie without nodes.

        Args:
            conv_ids: Additional conversations by ``conv_id``. Those without turns end at the root.
            growth: Size ratio between consecutive batches. A larger value means fewer passes, but
                proportionally more conversations per exit node.
            leg_turns: Maximum turns per segment, and so per row, at a few dozen bytes each. Affects node ids
                but not node statistics.
        """
        if growth < 2:
            raise ValueError(
                "Each batch must be at least twice as large as the one before"
            )
        if leg_turns < 1:
            raise ValueError("A leg must hold at least one turn")
        spark = turns.sparkSession
        with workspace(spark) as persist_result:
            segments = _build_segments(turns, conv_ids, leg_turns)
            last_segments = segments.filter(col("n_onward") == 0)
            ends = persist_result(
                last_segments.select("conv_id", _digest_at(_depth()).alias("node_id")),
                "ends",
            )
            distinct_segments = segments.groupBy("path", "sizes", "base").agg(
                F.sum("n_onward").alias("n_onward"),
                count("*").alias("n_ends"),
                F.min("conv_id").alias("first_end"),
            )
            uniform_hash = (shiftrightunsigned(xxhash64("path"), 11) + 1) / 2.0**53
            distinct_segments = materialise(
                distinct_segments.withColumn(
                    "batch", ceil(log(float(growth), uniform_hash))
                ),
                "distinct",
            )

            nodes = spark.createDataFrame(
                to_arrow_table(
                    [_Node(_ROOT_DIGEST, [0], 0, 0, -1, True, 0, None)], _NODES_SCHEMA
                )
            )
            for batch_id in sorted(
                distinct_segments.agg(collect_set("batch")).first()[0]
            ):
                located = _find_deepest_ancestors(
                    distinct_segments.filter(col("batch") == batch_id),
                    _build_handle_lookups(nodes),
                )
                nodes = materialise(_insert(nodes, located), "nodes")
            return cls(
                persist_result(
                    _with_descendant_segment_stats(nodes, segments), "nodes"
                ),
                ends,
                turns,
            )

    def nodes(self) -> DataFrame:
        """Return all nodes, expanding compacted edges to one node per turn.

        Columns are ``node_id``, ``parent_id``, ``depth``, ``conv_id`` (smallest member id), ``parent_conv_id`` (the
        parent's smallest member id), ``n_convs`` (member count), ``n_ends`` (members that end here), ``n_children``
        and ``n_bytes`` (size of the last turn's text). ``n_leaves`` and ``saved_bytes`` are summed over the node and
        its descendants; each node saves ``(n_convs - 1) * n_bytes``.
        """
        totals = self._subtree_totals()
        keyed_nodes = self.compacted.withColumns(
            {"own_id": _digest_at(_depth()), "top_id": _digest_at(col("top"))}
        )
        parent_min_ids = totals.select(
            col("own_id").alias("top_id"), col("subtree.first").alias("top_first")
        )
        joined = left_join_lookups(
            keyed_nodes, Lookup(totals, ["own_id"]), Lookup(parent_min_ids, ["top_id"])
        )
        joined = joined.withColumn(
            "subtree", coalesce("subtree", _node_stats())
        ).filter(col("subtree.n_convs") > 0)
        subtree = col("subtree")

        def build_node_struct(path: Column, depth: Column) -> Column:
            is_first = depth == col("top") + 1
            is_last = depth == _depth()
            preceding_bytes = _size_at(depth - 1)
            stored_bytes = subtree["stored_bytes"] - (
                preceding_bytes - _size_at(col("top"))
            )
            return struct(
                _digest_at(depth, path).alias("node_id"),
                _digest_at(depth - 1, path).alias("parent_id"),
                (col("base") + depth).alias("depth"),
                subtree["first"].alias("conv_id"),
                when(is_first, col("top_first"))
                .otherwise(subtree["first"])
                .alias("parent_conv_id"),
                subtree["n_convs"].alias("n_convs"),
                when(is_last, col("n_ends") - col("n_onward"))
                .otherwise(0)
                .alias("n_ends"),
                when(is_last, zeroifnull("n_children"))
                .otherwise(1)
                .alias("n_children"),
                (_size_at(depth) - preceding_bytes).alias("n_bytes"),
                greatest(subtree["n_leaves"], lit(1)).alias("n_leaves"),
                (
                    subtree["member_bytes"]
                    - subtree["n_convs"] * preceding_bytes
                    - stored_bytes
                ).alias("saved_bytes"),
            )

        edge_depths = sequence(col("top") + 1, _depth())
        return joined.select(
            inline(
                let(
                    col("path"),
                    lambda path: transform(
                        edge_depths, lambda d: build_node_struct(path, d)
                    ),
                )
            )
        )

    def nodes_with_texts(self) -> DataFrame:
        """Return :meth:`nodes` with the ``role`` and ``text`` of each node's last turn. Shared turns appear once."""
        turns = _with_depths(_encode_turns(self.turns))
        join_key = struct("conv_id", "depth").alias("key")
        return (
            self.nodes()
            .select(join_key, "*")
            .join(turns.select(join_key, "role", "text"), "key", "left")
            .drop("key")
        )

    def _subtree_totals(self) -> DataFrame:
        """For each non-leaf prefix, aggregate the statistics of all compacted nodes that share it."""
        depths = sequence(lit(0), when(_is_leaf(), col("top")).otherwise(_depth()))
        prefixes = let(
            col("path"),
            lambda path: transform(depths, lambda depth: _digest_at(depth, path)),
        )
        contributions = self.compacted.select(
            _node_stats().alias("own"),
            "base",
            "top",
            posexplode(prefixes).alias("depth", "own_id"),
        )
        # A subtrie's root already includes the statistics of later segments, so only its children are counted here.
        contributions = contributions.withColumn(
            "own", when((col("depth") > 0) | (col("base") == 0), col("own"))
        )
        sums = (
            F.sum(f"own.{name}").alias(name)
            for name in ("n_convs", "n_leaves", "member_bytes", "stored_bytes")
        )
        totals = contributions.groupBy("own_id").agg(
            struct(F.min("own.first").alias("first"), *sums).alias("subtree"),
            count_if(col("depth") == col("top")).alias("n_children"),
        )
        return materialise(totals, "subtrees")


def hash_terminal_ids(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per ``node_id`` from the ascending, comma-separated conversation ids that end there.

    Any number of duplicate conversations can end at one node. Their ids are sorted and serialized in parallel, and
    only the hash, which is inherently sequential, streams over the serialized text. Null ids are excluded.
    """

    def serialize_ids(rows: Iterable[tuple]) -> Iterator[tuple]:
        for node_id, members in groupby(rows, itemgetter(0)):
            for ids in batched(map(itemgetter(1), members), _IDS_PER_CHUNK):
                yield node_id, ids[0], ",".join(map(str, ids)).encode()

    def hash_chunks(rows: Iterable[tuple]) -> Iterator[tuple]:
        for node_id, node_chunks in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256(next(node_chunks)[2])
            for _, _, ids in node_chunks:
                hasher.update(b"," + ids)
            yield node_id, hasher.hexdigest()

    non_null_ends = ends.select("node_id", "conv_id").dropna()
    sorted_ends = non_null_ends.repartitionByRange(
        *non_null_ends.columns
    ).sortWithinPartitions(*non_null_ends.columns)
    chunks = map_rows(
        sorted_ends,
        serialize_ids,
        pa.schema({"node_id": pa.binary(), "first": pa.int64(), "ids": pa.binary()}),
    )
    chunks_by_node = chunks.repartition("node_id").sortWithinPartitions(
        "node_id", "first"
    )
    return map_rows(
        chunks_by_node,
        hash_chunks,
        pa.schema({"node_id": pa.binary(), "ends_sha256": pa.string()}),
    )


def _encode_turns(turns: DataFrame) -> DataFrame:
    """Replace null roles and texts with empty strings and add a digest of both as ``symbol``."""
    role = text_or_empty("role")
    text = text_or_empty("text")
    symbol = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256)).substr(
        1, _DIGEST_BYTES
    )
    columns = (
        col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        symbol.alias("symbol"),
    )
    return turns.select(*columns)


def _with_depths(encoded_turns: DataFrame) -> DataFrame:
    return with_row_numbers(encoded_turns, "conv_id", ["turn", "symbol"], "depth")


def _build_segments(
    turns: DataFrame, conv_ids: DataFrame | None, leg_turns: int
) -> DataFrame:
    """Compute each segment's ``path`` and ``sizes``. A prefix digest hashes the previous digest and the next symbol.

    The last prefix of a full segment is the exception; see :func:`_compute_segment_boundaries`.
    """

    def build_paths(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, base, symbols, sizes, start_digest, end_digest, n_onward in rows:
            *path, last_digest = accumulate(
                symbols, _extend_digest, initial=start_digest or _ROOT_DIGEST
            )
            yield conv_id, b"".join([*path, end_digest or last_digest]), [
                *accumulate(sizes, initial=0)
            ], base, n_onward or 0

    with workspace(turns.sparkSession) as persist_result:
        encoded_turns = _encode_turns(turns).select(
            "conv_id", "turn", "symbol", octet_length("text").alias("size")
        )
        turn_index = col("depth") - 1
        turn_struct = struct("depth", "symbol", "size")
        segmented_turns = _with_depths(encoded_turns).select(
            "conv_id",
            (turn_index - turn_index % leg_turns).alias("base"),
            turn_struct.alias("step"),
        )
        if conv_ids is not None:
            placeholders = conv_ids.select(
                col("conv_id").cast("long"), lit(0).alias("base")
            )
            segmented_turns = segmented_turns.unionByName(
                placeholders, allowMissingColumns=True
            )
        segments = segmented_turns.groupBy("conv_id", "base").agg(
            sort_array(collect_list("step")).alias("steps")
        )
        segments = materialise(
            segments.select("conv_id", "base", "steps.symbol", "steps.size"), "symbols"
        )

        # A struct join key is null-safe: unlike plain columns, it matches when the id is null.
        join_key = struct("conv_id", "base").alias("key")
        boundaries = _compute_segment_boundaries(segments, leg_turns).select(
            join_key, "start", "finish", "n_onward"
        )
        return persist_result(
            map_rows(
                left_join_lookups(
                    segments.select("*", join_key), Lookup(boundaries, ["key"])
                ).drop("key"),
                build_paths,
                _SEGMENTS_SCHEMA,
            ),
            "legs",
        )


def _compute_segment_boundaries(segments: DataFrame, leg_turns: int) -> DataFrame:
    """For long conversations, compute each segment's ``start`` digest and, if it is full, its ``finish`` digest.

    ``finish`` combines ``start`` with a single hash of all the segment's symbols. These segment hashes are computed
    in parallel, so the task that chains a conversation only streams over one short row per segment.
    """

    def chain_digests(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, conv_rows in groupby(rows, itemgetter(0)):
            start_digest = _ROOT_DIGEST
            for (conv_id, base, segment_hash), next_row in pairwise(
                chain(conv_rows, [None])
            ):
                end_digest = segment_hash and _extend_digest(start_digest, segment_hash)
                yield conv_id, base, start_digest, end_digest, int(next_row is not None)
                start_digest = end_digest

    is_full = F.size("symbol") == leg_turns
    segment_hash = unhex(
        sha2(array_join(transform("symbol", lambda symbol: F.hex(symbol)), ""), 256)
    )
    hashed_segments = segments.filter(is_full | (col("base") > 0)).select(
        "conv_id", "base", when(is_full, segment_hash).alias("seal")
    )
    return map_rows(
        hashed_segments.repartition("conv_id").sortWithinPartitions("conv_id", "base"),
        chain_digests,
        _BOUNDARIES_SCHEMA,
    )


def _with_descendant_segment_stats(nodes: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the descendant leaf count (``later_leaves``) and saved bytes (``later_saved``) to each subtrie root.

    Each subtrie's totals are attributed to its smallest member. A reverse running sum over each conversation then
    adds them to every ancestor exactly once, so the cost is linear rather than quadratic in the number of segments.
    """
    root_id = _digest_at(lit(0)).alias("node_id")
    is_continuation = col("base") > 0
    saved_bytes = (col("n_ends") - 1) * _size_at(_depth()) + _size_at(col("top"))
    metrics = {"later_leaves": _is_leaf().cast("long"), "later_saved": saved_bytes}
    sums = [F.sum(name).alias(name) for name in metrics]

    subtries = (
        nodes.filter(is_continuation).withColumns(metrics).groupBy("base", root_id)
    )
    subtrie_totals = subtries.agg(F.min("first_end").alias("conv_id"), *sums)
    entries = subtrie_totals.unionByName(
        segments.filter(is_continuation).select("conv_id", "base", root_id),
        allowMissingColumns=True,
    )
    reverse_window = Window.partitionBy("conv_id").orderBy(desc("base"))
    segment_totals = entries.groupBy("conv_id", "base", "node_id").agg(*sums)
    descendant_totals = (
        segment_totals.withColumns(
            {name: F.sum(name).over(reverse_window) for name in metrics}
        )
        .groupBy("node_id")
        .agg(*sums)
    )
    return left_join_lookups(
        nodes.withColumn("node_id", _digest_at(_depth())),
        Lookup(descendant_totals, ["node_id"]),
    ).drop("node_id")


def _build_handle_lookups(nodes: DataFrame) -> dict[int, Lookup]:
    """Build lookups of inner nodes keyed by ``handle``, one per number of trailing zeros in the handle's depth."""
    # The lowest set bit of the 2-fattest number in (top, depth] is the highest bit in which the two bounds differ.
    trailing_zeros = length(F.bin(col("top").bitwiseXOR(_depth()))) - 1
    inner_nodes = nodes.filter(col("is_inner") & (col("top") >= 0)).select(
        trailing_zeros.alias("zeros"),
        _digest_at(
            _depth() - _depth() % F.pow(lit(2), trailing_zeros).cast("int")
        ).alias("handle"),
        _depth().alias("node_depth"),
        _digest_at(_depth()).alias("node_id"),
    )
    lookup_sizes = (
        inner_nodes.groupBy("zeros").agg(F.sum(row_bytes(inner_nodes.schema))).collect()
    )
    return {
        trailing_zeros: Lookup(
            inner_nodes.filter(col("zeros") == trailing_zeros).drop("zeros"),
            ["handle"],
            size=size,
        )
        for trailing_zeros, size in lookup_sizes
    }


def _find_deepest_ancestors(
    batch: DataFrame, handle_lookups: dict[int, Lookup]
) -> DataFrame:
    """Use fat binary search to find ``top``, the depth of each conversation's deepest proper inner ancestor.

    That depth always lies between ``top`` and ``limit``. Each step probes the 2-fattest depth in ``(top, limit]``.
    If the prefix at that depth is an ancestor's handle, the search continues below that ancestor; otherwise it
    continues at shallower depths than the probe. One join covers all probes with the same number of trailing zeros.
    """
    top = col("top")
    limit = col("limit")
    probe = col("probe")
    # If an inner node's depth needed more bits, it or an ancestor would have a handle depth with more trailing zeros.
    n_bits = max(handle_lookups, default=-1) + 1
    max_depth = least(_depth() - 1, lit((1 << n_bits) - 1))
    batch = batch.withColumns({"top": least(max_depth, lit(0)), "limit": max_depth})
    for trailing_zeros in reversed(range(n_bits)):
        candidate_depth = limit - pmod(limit, lit(1 << trailing_zeros))
        batch = batch.withColumn("probe", when(candidate_depth > top, candidate_depth))
        if trailing_zeros not in handle_lookups:
            batch = batch.withColumn("limit", coalesce(probe - 1, limit))
            continue
        joined = left_join_lookups(
            batch.withColumn("handle", _digest_at(probe)),
            handle_lookups[trailing_zeros],
        )
        is_ancestor = (col("node_depth") <= limit) & (
            _digest_at(col("node_depth")) == col("node_id")
        )
        new_bounds = {
            "top": when(is_ancestor, col("node_depth")).otherwise(top),
            "limit": when(is_ancestor | probe.isNull(), limit).otherwise(probe - 1),
        }
        batch = joined.withColumns(new_bounds).drop("handle", "node_depth", "node_id")
    return batch.withColumn("is_inner", lit(False)).select(*_Node._fields)


def _insert(nodes: DataFrame, located: DataFrame) -> DataFrame:
    """Group each conversation with its exit node, keyed by the first prefix on the node's edge, and split that edge."""

    def split_edges(rows: Iterable[tuple]) -> Iterator[_Node]:
        for _, edge_nodes in groupby(
            map(_Node._make, rows), lambda node: _get_prefix_digest(node, node.top + 1)
        ):
            yield from _build_compacted_nodes(edge_nodes)

    edge_key = _digest_at(col("top") + 1)
    return map_rows(
        nodes.unionByName(located)
        .repartition(edge_key)
        .sortWithinPartitions(edge_key, "path"),
        split_edges,
        _NODES_SCHEMA,
    )


def _build_compacted_nodes(sorted_nodes: Iterator[_Node]) -> Iterator[_Node]:
    """Merge sorted nodes whose edges start with the same turn, yielding the resulting compacted nodes."""
    stack = [next(sorted_nodes)]
    for node in sorted_nodes:
        common_depth = _common_prefix_depth(stack[-1], node)
        while stack[-1].top >= common_depth:
            yield stack.pop()
        last = stack.pop()
        if last.depth > common_depth:
            yield last._replace(top=common_depth)
            path = last.path[: (common_depth + 1) * _DIGEST_BYTES]
            sizes = last.sizes[: common_depth + 1]
            last = _Node(path, sizes, last.base, 0, last.top, True, 0, None)
        if node.depth > common_depth:
            stack += last._replace(is_inner=True), node._replace(top=common_depth)
        else:
            # Conversations are deduplicated, so one of the two is an inner node where no conversation ends yet.
            stack.append(
                max(last, node, key=lambda candidate: candidate.n_ends)._replace(
                    top=last.top, is_inner=True
                )
            )
    yield from stack


def _common_prefix_depth(node: _Node, other: _Node) -> int:
    depths = range(min(node.depth, other.depth) + 1)
    return (
        bisect_left(
            depths,
            True,
            key=lambda depth: _get_prefix_digest(node, depth)
            != _get_prefix_digest(other, depth),
        )
        - 1
    )


def _extend_digest(prefix: bytes, symbol: bytes) -> bytes:
    return hashlib.blake2b(prefix + symbol, digest_size=_DIGEST_BYTES).digest()


def _get_prefix_digest(node: _Node, depth: int) -> bytes:
    return node.path[depth * _DIGEST_BYTES : (depth + 1) * _DIGEST_BYTES]


def _node_stats() -> Column:
    """Return a compacted node's contribution to the totals of every subtree that contains it."""
    return struct(
        col("first_end").alias("first"),
        col("n_ends").alias("n_convs"),
        (_is_leaf().cast("long") + zeroifnull("later_leaves")).alias("n_leaves"),
        (col("n_ends") * _size_at(_depth()) + zeroifnull("later_saved")).alias(
            "member_bytes"
        ),
        (_size_at(_depth()) - _size_at(col("top"))).alias("stored_bytes"),
    )


def _is_leaf() -> Column:
    return ~col("is_inner") & (col("n_onward") == 0)


def _depth() -> Column:
    return F.size("sizes") - 1


def _digest_at(depth: Column, path: Column | str = "path") -> Column:
    return when(depth >= 0, substring(path, depth * _DIGEST_BYTES + 1, _DIGEST_BYTES))


def _size_at(depth: Column) -> Column:
    return get("sizes", greatest(depth, lit(0)))
