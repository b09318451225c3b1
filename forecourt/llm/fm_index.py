"""A bidirectional FM-index over the words of one shard, used to enumerate phrases up to a fixed length.

The shard's text segments are concatenated as word ids, with a separator before each. The index stores the
Burrows-Wheeler transforms of that sequence and of its reverse. A phrase maps to an interval of rows in each, whose
width is the phrase's count. See Lam et al., "High throughput short read alignment via bi-directional BWT" (2009).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from forecourt.llm.tasks import counts_to_offsets

SEPARATOR_ID = 0


class Phrases(NamedTuple):
    """All phrases of one length, in forward index order.

    Each phrase is its ``parent`` (an index into the phrases one word shorter) followed by a ``word``. Its intervals
    start at row ``forward`` in the forward index and row ``mirrored`` in the reverse index, and span ``count`` rows.
    """

    parent: np.ndarray
    word: np.ndarray
    forward: np.ndarray
    mirrored: np.ndarray
    count: np.ndarray


class FmIndex:
    """Indexes phrases of up to ``depth`` words in a ``sequence`` of word ids that starts with a separator."""

    def __init__(self, sequence: np.ndarray, depth: int) -> None:
        self._depth = depth
        forward_bwt = _burrows_wheeler_transform(sequence, depth)
        reverse_bwt = _burrows_wheeler_transform(sequence[::-1], depth)
        self._left_runs = _assign_run_ids(forward_bwt)
        self._right_runs = _assign_run_ids(reverse_bwt)
        order = _stable_argsort(reverse_bwt)
        self._first_column = reverse_bwt[order]
        self._last_to_first = np.empty_like(order)
        self._last_to_first[order] = np.arange(len(order))

    def levels(self) -> Iterator[Phrases]:
        """Yield the phrases of each length, from one word up to the index depth."""
        phrases = Phrases(
            *np.array(
                [[0], [SEPARATOR_ID], [0], [0], [len(self._first_column)]], np.int32
            )
        )
        for _ in range(self._depth):
            phrases = self._extend_right(phrases)
            yield phrases

    def branching(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Return left and right masks of the phrases that have multiple extensions or a separator on that side."""
        sides = (self._left_runs, phrases.forward), (self._right_runs, phrases.mirrored)
        return tuple(
            (runs[start] == 0) | (runs[start] != runs[start + phrases.count - 1])
            for runs, start in sides
        )

    def _extend_right(self, phrases: Phrases) -> Phrases:
        """Extend each phrase by one word to the right.

        LF-mapping sends the reverse index rows that share a next word to contiguous rows, which form the new
        reverse interval. The forward interval is split among the next words in sorted order.
        """
        offsets = counts_to_offsets(phrases.count)
        rows = np.repeat(phrases.mirrored - offsets[:-1], phrases.count) + np.arange(
            offsets[-1]
        )
        parents = np.repeat(
            np.arange(len(phrases.count), dtype=np.int32), phrases.count
        )
        lf_rows = _sort_within_groups(parents, self._last_to_first[rows])
        words = self._first_column[lf_rows]

        run_starts = np.flatnonzero(
            np.diff(parents, prepend=-1) | np.diff(words, prepend=-1)
        )
        is_word = words[run_starts] != SEPARATOR_ID
        run_starts, counts = run_starts[is_word], np.diff(
            run_starts, append=offsets[-1]
        )[is_word].astype(np.int32)
        forward = (phrases.forward - offsets[:-1])[parents[run_starts]] + run_starts
        return Phrases(
            parents[run_starts],
            words[run_starts],
            forward.astype(np.int32),
            lf_rows[run_starts],
            counts,
        )


def _burrows_wheeler_transform(sequence: np.ndarray, depth: int) -> np.ndarray:
    """Return the symbol preceding each rotation, with rotations radix-sorted by their first ``depth`` symbols.

    Ties beyond that depth do not affect the intervals of phrases within it, so repetitive text adds no cost.
    """
    preceding = np.roll(sequence, 1)
    order = np.arange(len(sequence), dtype=np.int32)
    for _ in range(depth):
        order = order[_stable_argsort(preceding[order])] - 1
        order[order < 0] += len(sequence)
    return preceding[order]


def _assign_run_ids(bwt: np.ndarray) -> np.ndarray:
    """Assign a one-based id to each run of equal words; separators get 0."""
    return np.cumsum(np.diff(bwt, prepend=-1) != 0, dtype=np.int32) * (
        bwt != SEPARATOR_ID
    )


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    return _sort_within_groups(symbols, np.arange(len(symbols)))


def _sort_within_groups(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sort the values by group, then by value. Packing both into one integer is much faster than an indirect sort."""
    packed = groups.astype(np.int64)
    packed <<= 32
    packed |= values
    packed.sort()
    return packed.astype(np.int32)
