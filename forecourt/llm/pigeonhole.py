"""Hamming-distance similarity search over 64-bit fingerprints, using the generalised pigeonhole principle.

Partition the bits into m parts and assign each a threshold of at least -1, summing to ``max_distance - m + 1``.
Two fingerprints within ``max_distance`` are then within the threshold on at least one part (Qin et al.,
"GPH: Similarity Search in Hamming Space", 2018). This holds for any partitioning and any such thresholds, so
the statistics below affect only performance, never which matches are found.

1. Group correlated bits into the same part, which keeps the other parts selective.
2. Estimate the candidate count for each part and threshold from histograms over all fingerprints.
3. Choose minimum-cost thresholds per fingerprint by dynamic programming. A fingerprint in a hot bucket
   of one part skips that part and uses a larger search radius in another.
4. Join probes to indexed fingerprints in tiles of bounded size and verify the Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from forecourt.operators.joins import Lookup, left_join_lookups
from forecourt.sources.scratch import materialise

BitPartition = tuple[int, ...]

FINGERPRINT_BITS = 64

# Each part's histogram has at most 2 ** _CELL_BITS cells, regardless of corpus size.
_CELL_BITS = 14

# Shuffling a probe costs about as much as verifying this many candidates.
_PROBE_COST = 100


@dataclass(frozen=True)
class SearchPlan:
    """A partitioning of the bits into ``parts``, with each part's estimated cost by threshold and histogram cell."""

    max_distance: int
    parts: Sequence[BitPartition]
    costs: Sequence[np.ndarray]

    @property
    def indexed_parts(self) -> list[BitPartition]:
        """The parts to index, followed by the full fingerprint if some buckets are too large to search."""
        _, worst_cost = allocate_thresholds(
            [costs.max(axis=1, keepdims=True) for costs in self.costs],
            self.max_distance,
        )
        return (
            [*self.parts, tuple(range(FINGERPRINT_BITS))]
            if worst_cost[0] > self._enumeration_cost
            else list(self.parts)
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's thresholds, with one row per part and a final row for the full fingerprint.

        If a fingerprint is in a hot bucket in every part, it is cheaper to enumerate all possible neighbours
        and look them up directly. This bounds the work per fingerprint even in a huge near-duplicate cluster.
        """
        costs = [
            table[:, _to_histogram_cells(fingerprints, part)]
            for part, table in zip(self.parts, self.costs)
        ]
        thresholds, cost = allocate_thresholds(costs, self.max_distance)
        use_enumeration = cost > self._enumeration_cost
        return np.vstack(
            [
                np.where(use_enumeration, -1, thresholds),
                np.where(use_enumeration, self.max_distance, -1),
            ]
        )

    @property
    def _enumeration_cost(self) -> float:
        return float(
            _PROBE_COST
            * sum(
                comb(FINGERPRINT_BITS, distance)
                for distance in range(self.max_distance + 1)
            )
        )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 512
) -> DataFrame:
    """Return (``left``, ``right``) edges spanning each connected component of the fingerprint similarity graph.

    Each task reduces its verified pairs to a spanning forest, so the edge count stays linear even when
    the pair count does not. Buckets with more than ``tile_size`` entries are split into tiles, which are
    distributed across tasks and together cover every candidate pair.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BITS - 1}")
    distinct = materialise(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    )
    entries = materialise(
        _build_index_and_probe_entries(distinct, plan_search(distinct, max_distance)),
        "probes",
    )

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            yield pa.record_batch(
                list(_build_spanning_forest(_find_near_pairs(tiles, max_distance))),
                ["left", "right"],
            )

    tile_keys = ["part", "key", "tile"]
    tiled = _with_tiles(entries, tile_size).select(
        *tile_keys, "is_probe", "fingerprint"
    )
    return (
        tiled.repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "is_probe")
        .mapInArrow(verify_candidates, "left long, right long")
    )


def plan_search(fingerprints: DataFrame, max_distance: int) -> SearchPlan:
    """Choose the part count and bit partitioning with the lowest mean cost. Larger corpora need wider parts."""
    correlation = _compute_bit_correlation(fingerprints)
    splits = [
        partition_bits(correlation, count)
        for count in range(max_distance // 2 + 1, max_distance + 2)
    ]
    histograms = _build_histograms(
        fingerprints, [part for split in splits for part in split]
    )

    def estimate_mean_cost(plan: SearchPlan) -> float:
        cell_weights = [
            histograms[part] / max(histograms[part].sum(), 1) for part in plan.parts
        ]
        _, cost = allocate_thresholds(
            [
                costs @ weights[:, None]
                for costs, weights in zip(plan.costs, cell_weights)
            ],
            max_distance,
        )
        return cost[0] + _PROBE_COST * len(plan.parts)

    plans = (
        SearchPlan(
            max_distance,
            split,
            [
                _estimate_search_costs(histograms[part], len(part), max_distance)
                for part in split
            ],
        )
        for split in splits
    )
    return min(plans, key=estimate_mean_cost)


def partition_bits(correlation: np.ndarray, count: int) -> list[BitPartition]:
    """Partition the bits into ``count`` near-equal parts, greedily adding the bit most correlated with each part."""
    abs_correlation = np.abs(correlation)
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for remaining_parts in range(count, 0, -1):
        part: list[int] = []
        for _ in range(len(unassigned) // remaining_parts):
            part.append(
                unassigned.pop(
                    int(
                        abs_correlation[np.ix_(unassigned, part or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        parts.append(tuple(part))
    return parts


def allocate_thresholds(
    costs: Sequence[np.ndarray], max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost valid thresholds, indexed by part and query, and the total cost per query.

    ``costs[part][threshold + 1, query]`` is the cost of a choice. Each part uses ``threshold + 1`` units,
    and the units must sum to ``max_distance + 1``. The dynamic programming state ``min_costs[units]`` is
    the minimum cost of allocating that many units to the parts processed so far.
    """
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[: units + 1] + min_costs[units::-1]
            for units in range(max_distance + 2)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    queries = np.arange(min_costs.shape[1])
    remaining_units = np.full(len(queries), max_distance + 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining_units, queries])
        remaining_units = remaining_units - allocations[-1]
    return np.array([remaining_units, *reversed(allocations)]) - 1, min_costs[-1]


def _compute_bit_correlation(fingerprints: DataFrame) -> np.ndarray:
    """For each bit pair, compute the fraction of fingerprints where they agree minus the fraction where they differ."""

    def count_agreements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net_agreement = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            signs = (
                2.0
                * (
                    batch["fingerprint"].to_numpy()[:, None]
                    >> np.arange(FINGERPRINT_BITS)
                    & 1
                )
                - 1
            )
            net_agreement += signs.T @ signs
        yield pa.record_batch(
            [np.arange(net_agreement.size), net_agreement.ravel()], ["pair", "surplus"]
        )

    sums = (
        fingerprints.mapInArrow(count_agreements, "pair long, surplus double")
        .groupBy("pair")
        .sum("surplus")
    )
    net_agreement = _collect_as_array(
        sums, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    return net_agreement / max(net_agreement[0, 0], 1)


def _build_histograms(
    fingerprints: DataFrame, parts: Sequence[BitPartition]
) -> dict[BitPartition, np.ndarray]:
    def emit_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for part_id, part in enumerate(parts):
                yield pa.record_batch(
                    [part_id << _CELL_BITS | _to_histogram_cells(values, part)],
                    ["cell"],
                )

    counts_df = fingerprints.mapInArrow(emit_cells, "cell long").groupBy("cell").count()
    counts = _collect_as_array(counts_df, len(parts) << _CELL_BITS).reshape(
        len(parts), -1
    )
    return {
        part: cells[: 1 << min(len(part), _CELL_BITS)]
        for part, cells in zip(parts, counts)
    }


def _collect_as_array(entries: DataFrame, size: int) -> np.ndarray:
    """Collect at most ``size`` (index, value) rows into a dense array on the driver."""
    indices, values = entries.toArrow().columns
    return np.bincount(indices.to_numpy(), values.to_numpy(), size)


def _to_histogram_cells(fingerprints: np.ndarray, part: BitPartition) -> np.ndarray:
    """XOR-fold the part's bits into a histogram cell index, so flipping one input bit flips one index bit."""
    cells = np.zeros_like(fingerprints)
    for position, bit in enumerate(part):
        cells ^= (fingerprints >> bit & 1) << position % _CELL_BITS
    return cells


def _estimate_search_costs(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """Estimate a part's probe and candidate verification cost, indexed by threshold (from -1) and cell.

    Bucket size is estimated as the uniform average plus any excess in its cell beyond random variation.
    """
    mean_count = histogram.mean()
    bucket_sizes = histogram.sum() / 2.0**width + np.maximum(
        histogram - mean_count - 3 * np.sqrt(mean_count), 0
    )
    cost_by_distance = np.zeros((max_distance + 2, len(histogram)))
    cost_by_distance[1] = _PROBE_COST + bucket_sizes
    for position in range(width):
        cost_by_distance[2:] += cost_by_distance[
            1:-1, np.arange(len(histogram)) ^ 1 << position % _CELL_BITS
        ]
    return cost_by_distance.cumsum(axis=0)


def _build_index_and_probe_entries(
    fingerprints: DataFrame, plan: SearchPlan
) -> DataFrame:
    """Emit one index entry per fingerprint and part, plus a probe entry for every key within its threshold."""
    parts = plan.indexed_parts
    schema = "part long, key long, is_probe long, fingerprint long"

    def build_batch(
        part_id: int, keys: np.ndarray, is_probe: int, values: np.ndarray
    ) -> pa.RecordBatch:
        columns = [
            np.full(len(keys), part_id),
            keys,
            np.full(len(keys), is_probe),
            values,
        ]
        return pa.record_batch(columns, ["part", "key", "is_probe", "fingerprint"])

    def emit_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for part_id, (part, thresholds) in enumerate(
                zip(parts, plan.thresholds(values))
            ):
                keys = values & _build_bitmask(part)
                yield build_batch(part_id, keys, 0, values)
                for distance in range(thresholds.max(initial=-1) + 1):
                    probe_indices = np.flatnonzero(thresholds >= distance)
                    for flipped_bits in combinations(part, distance):
                        yield build_batch(
                            part_id,
                            keys[probe_indices] ^ _build_bitmask(flipped_bits),
                            1,
                            values[probe_indices],
                        )

    return fingerprints.mapInArrow(emit_entries, schema)


def _build_bitmask(bits: Iterable[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _with_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Split each large bucket into a tile grid, replicating index entries across a row and probes down a column."""
    is_probe = F.col("is_probe") == 1
    grid_sizes = entries.groupBy("part", "key").agg(
        ceil(count_if(~is_probe) / tile_size).alias("rows"),
        ceil(count_if(is_probe) / tile_size).alias("columns"),
    )
    with_grid_sizes = left_join_lookups(
        entries,
        Lookup(grid_sizes.filter(greatest("rows", "columns") > 1), ["part", "key"]),
    )

    n_rows, n_cols = (greatest(name, lit(1)) for name in ("rows", "columns"))
    row, col = (pmod(xxhash64("fingerprint"), count) for count in (n_rows, n_cols))
    col_tiles = sequence(col, n_rows * n_cols - 1, n_cols)
    row_tiles = sequence(row * n_cols, (row + 1) * n_cols - 1)
    return with_grid_sizes.withColumn(
        "tile", explode(when(is_probe, col_tiles).otherwise(row_tiles))
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted entries on tile boundaries, yielding matrices with one row per input column."""
    pending = np.zeros((5, 0), np.int64)
    for batch in batches:
        entries = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete_tiles, pending = np.hsplit(
            entries, [_tile_starts(entries).max(initial=0)]
        )
        yield complete_tiles
    yield pending


def _tile_starts(entries: np.ndarray) -> np.ndarray:
    """Return the start offset of each entry's tile."""
    is_tile_start = np.diff(entries[:3], prepend=-1).any(axis=0)
    return np.maximum.accumulate(
        np.where(is_tile_start, np.arange(len(is_tile_start)), 0)
    )


def _find_near_pairs(entries: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the pairs within ``max_distance``. All probes scan their tiles' index entries in lockstep."""
    is_probe, values = entries[3:]
    probes = values[is_probe == 1]
    cursors = _tile_starts(entries)[is_probe == 1]
    pairs = [np.zeros((2, 0), np.int64)]
    while (is_active := is_probe[cursors] == 0).any():
        probes = probes[is_active]
        cursors = cursors[is_active]
        candidates = values[cursors]
        is_match = (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
        ) & (probes > candidates)
        pairs.append(np.array([probes[is_match], candidates[is_match]]))
        cursors += 1
    return np.hstack(pairs)


def _build_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Link each fingerprint in ``pairs`` to the smallest fingerprint in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return np.array([nodes, nodes[roots]]).compress(nodes != nodes[roots], axis=1)
