"""Longest previous factors from a suffix array (Crochemore and Ilie, Information Processing Letters, 2008)."""

from __future__ import annotations

import numpy as np


def longest_previous_factors(suffixes: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest common prefix (LCP) with any earlier suffix.

    `suffixes` has one row of bytes per suffix, in text order and truncated to the maximum length of interest. The best
    match among earlier suffixes is one of the two nearest in sorted order: the previous or the next smaller position
    in the suffix array.
    """
    num_suffixes, max_length = suffixes.shape
    factors = np.zeros(num_suffixes, np.int32)
    if num_suffixes < 2:
        return factors
    suffix_array = np.argsort(
        suffixes.view(f"S{max_length}").ravel(), kind="stable"
    ).astype(np.int32)
    lcp = _adjacent_lcp_lengths(suffixes[suffix_array])
    previous_lcp = _lcp_with_previous_smaller(suffix_array, lcp)
    next_lcp = _lcp_with_previous_smaller(suffix_array[::-1], lcp[::-1])[::-1]
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def _adjacent_lcp_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, of each pair of adjacent rows."""
    mismatches = rows[1:] != rows[:-1]
    first_diff = mismatches.argmax(axis=1)
    max_length = rows.shape[1]
    return np.where(
        mismatches[np.arange(len(first_diff)), first_diff], first_diff, max_length
    ).astype(np.min_scalar_type(max_length))


def _lcp_with_previous_smaller(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with the nearest lower-ranked suffix that has a smaller position, or 0 if none.

    Level k of a sparse table holds the minimum position and minimum LCP over the 2^k ranks ending at each rank.
    Vectorised binary lifting skips back over the ranks with greater positions. A leading sentinel ends the search.
    """
    levels = [(np.insert(suffix_array, 0, -1), np.insert(lcp, 0, [0, 0]))]
    while (levels[-1][0][:-1] > suffix_array).any():
        stride = 1 << (len(levels) - 1)
        levels.append(
            tuple(
                np.append(row[:stride], np.minimum(row[stride:], row[:-stride]))
                for row in levels[-1]
            )
        )

    cursors = np.arange(len(suffix_array))
    match_lengths = levels[0][1][1:].copy()
    for level in reversed(range(len(levels) - 1)):
        min_position, min_lcp = levels[level]
        active = np.flatnonzero(min_position[cursors] > suffix_array)
        match_lengths[active] = np.minimum(
            match_lengths[active], min_lcp[cursors[active]]
        )
        cursors[active] -= 1 << level
    return match_lengths
