"""Build the enhanced suffix array for a shard of fragments and scan its longest common prefix (LCP) interval tree."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from txnrisk.llm.arrays import sizes_to_offsets

NO_BYTE = -1


class SuffixArray(NamedTuple):
    """Sorted suffixes, each with its original index, LCP length with the previous suffix, and preceding byte."""

    order: np.ndarray
    common_prefix: np.ndarray
    left_byte: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    fragment_offsets: np.ndarray,
    fragment_idx: np.ndarray,
    suffix_offsets: np.ndarray,
) -> SuffixArray:
    """Sort the suffixes of ``data`` given by ``fragment_idx`` and ``suffix_offsets``, each truncated at its fragment's end."""
    sizes = np.diff(fragment_offsets)
    width = int(sizes.max())
    padded = np.zeros((len(sizes), width + int(suffix_offsets.max()) + 2), np.uint8)
    padded[np.arange(padded.shape[1]) < sizes[:, None]] = data
    lengths = sizes[fragment_idx] - suffix_offsets
    keys = sliding_window_view(padded, width + 2, axis=1)[fragment_idx, suffix_offsets]
    # Append the length as a tiebreaker, so that a suffix sorts before longer ones that only add trailing zero bytes.
    keys[:, width:] = lengths.astype(">u2").view(np.uint8).reshape(-1, 2)
    order = np.argsort(keys.view(f"S{width + 2}").ravel(), kind="stable")
    keys, lengths = keys[order], lengths[order]
    mismatches = keys[1:] != keys[:-1]
    mismatches[:, width] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    left_byte = np.where(
        suffix_offsets > 0,
        padded[fragment_idx, suffix_offsets - 1].astype(np.int16),
        NO_BYTE,
    )
    return SuffixArray(order, np.concatenate([[0], lcp]), left_byte[order])


def find_maximal_intervals(suffixes: SuffixArray, min_length: int) -> np.ndarray:
    """Return a (length, start, end) row per maximal repeat, whose occurrences are the suffixes ``order[start:end]``.

    Every LCP interval is right-maximal. It is also left-maximal if its suffixes are not all preceded by the
    same byte.
    """
    left_byte = suffixes.left_byte
    lcp = np.append(
        np.where(suffixes.common_prefix >= min_length, suffixes.common_prefix, 0), 0
    )
    left_changes = sizes_to_offsets(
        (left_byte[1:] != left_byte[:-1]) | (left_byte[1:] == NO_BYTE)
    )
    # Prune subtrees whose suffixes are all preceded by the same byte, since they contain no maximal repeats.
    roots = np.flatnonzero(lcp == 0)
    lcp[:-1] *= np.repeat(
        left_changes[roots[1:] - 1] > left_changes[roots[:-1]], np.diff(roots)
    )
    change_positions = np.flatnonzero(np.diff(lcp, prepend=0))
    intervals = np.array(
        list(
            _iter_lcp_intervals(
                change_positions.tolist(), lcp[change_positions].tolist()
            )
        ),
        np.int64,
    ).reshape(-1, 3)
    return intervals[left_changes[intervals[:, 2] - 1] > left_changes[intervals[:, 1]]]


def _iter_lcp_intervals(
    positions: list[int], lcp_values: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up with a stack, given the positions where the LCP value changes."""
    stack = [(0, 0)]
    for position, lcp in zip(positions, lcp_values, strict=True):
        start = position - 1
        while lcp < stack[-1][0]:
            length, start = stack.pop()
            yield length, start, position
        if lcp > stack[-1][0]:
            stack.append((lcp, start))
