"""Compute the min-hashes of all subsequences of a text in space linear in its length.

Each node of the Cartesian tree over the token hashes is the minimum of its range. Every subsequence
within that range that contains the node has the node's hash as its min-hash, so a single *compact
window* represents all of them (Peng, Wang and Deng, 2023).
"""

from typing import NamedTuple

import numpy as np

from uptake.llm.arrays import LOW_32_BITS_MASK, expand_ranges, mix64, sliding_minima

# Break ties between equal hashes by hashed position, which keeps the tree shallow for repetitive text.
HASH_MULTIPLIER = 0x9E3779B9
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 2**32)


class Windows(NamedTuple):
    """Subsequences that share a `signature`, start in [left, first] and end in [last, right]."""

    signature: np.ndarray
    left: np.ndarray
    first: np.ndarray
    last: np.ndarray
    right: np.ndarray

    def where(self, selector: np.ndarray) -> "Windows":
        """Return the windows selected by a boolean mask or an index array."""
        return Windows(*(values[selector] for values in self))


def cartesian_windows(hashes: np.ndarray, min_length: int) -> Windows:
    """Return the Cartesian tree nodes that span at least `min_length` tokens, in text order.

    These are the sliding-window minima for that length. They form the top of the tree, so the
    nearest smaller values that bound their ranges are also among these nodes.
    """
    tiebreakers = np.arange(len(hashes), dtype=np.uint32) * np.uint32(HASH_MULTIPLIER)
    _, ranks = sliding_minima(hashes & ~LOW_32_BITS_MASK | tiebreakers, min_length)
    nodes = (ranks.astype(np.uint32) * np.uint32(HASH_MULTIPLIER_INVERSE)).astype(
        np.int64
    )
    left = np.append(nodes, -1)[_previous_smaller(ranks)] + 1
    right = (
        np.append(nodes[::-1], len(hashes))[_previous_smaller(ranks[::-1])][::-1] - 1
    )
    return Windows(hashes[nodes], left, nodes, nodes, right)


def join_windows(windows: Windows, nodes: Windows, min_length: int) -> Windows:
    """Interval-join windows with another hash function's nodes, keeping subsequences in both."""
    starts = np.searchsorted(nodes.first, windows.left)
    window_idx, node_idx = expand_ranges(
        starts, np.searchsorted(nodes.first, windows.right, "right") - starts
    )
    overlaps = (nodes.left[node_idx] <= windows.first[window_idx]) & (
        nodes.right[node_idx] >= windows.last[window_idx]
    )
    a = windows.where(window_idx[overlaps])
    b = nodes.where(node_idx[overlaps])
    joined = Windows(
        mix64(a.signature) + b.signature,
        np.maximum(a.left, b.left),
        np.minimum(a.first, b.first),
        np.maximum(a.last, b.last),
        np.minimum(a.right, b.right),
    )
    return joined.where(joined.right - joined.left + 1 >= min_length)


def _previous_smaller(ranks: np.ndarray) -> np.ndarray:
    """Return the index of each rank's previous smaller value, or -1, using pointer jumping."""
    previous = np.arange(-1, len(ranks) - 1)
    pending = np.arange(len(ranks))
    while pending.size:
        candidate = previous[pending]
        pending = pending[(candidate >= 0) & (ranks[candidate] > ranks[pending])]
        previous[pending] = previous[previous[pending]]
    return previous
