"""Bounded-depth suffix arrays and their longest previous factor (LPF) arrays.

For a given suffix, the earlier suffix with the longest common prefix (LCP) is one of two candidates:
the nearest smaller position before it in suffix order, or the nearest after it. See Crochemore
and Ilie, "Computing Longest Previous Factor in linear time and applications" (2008).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes, which must lie within `data`.

    Return the sort order, as indices into `starts`, and each suffix's LCP with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = prefixes.view(f"S{depth}").ravel().argsort()
    prefixes = prefixes[order]
    mismatches = prefixes[1:] != prefixes[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    lcp = np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        depth,
    )
    return order, np.concatenate([[0], lcp])


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest match at a smaller position, in suffix order.

    `positions` is the suffix array and `lcp` is its LCP array. Matches shorter than `min_length`
    are reported as 0, which lets their search stop early.
    """
    left_matches = _previous_smaller_match(positions, lcp, min_length)
    right_matches = _previous_smaller_match(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )
    return np.maximum(left_matches, right_matches[::-1])


def _previous_smaller_match(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find each suffix's LCP with the previous smaller position by vectorized pointer jumping."""
    pointers = np.arange(-1, len(positions) - 1)
    match_lengths = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        is_greater = positions[pointers[active]] > positions[active]
        active = active[is_greater & (match_lengths[active] >= min_length)]
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
    return np.where(match_lengths >= min_length, match_lengths, 0)
