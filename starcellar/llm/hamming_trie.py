"""Binary tries of 64-bit keys, joined by traversing pairs of nodes within a maximum Hamming distance."""

from collections.abc import Iterator

import numpy as np

_PAIRS_PER_BATCH = 1 << 16


class Tries:
    """One path-compressed trie per segment of ``keys`` delimited by ``bounds``. Segments must be sorted and distinct.

    Node i is the root of segment i. The keys under a node differ only in its ``open_bits``, so its ``first`` key
    represents their common prefix. Its children are ``child`` and ``child + 1``.
    """

    def __init__(self, keys: np.ndarray, bounds: np.ndarray):
        starts = bounds[:-1]
        ends = bounds[1:]
        num_nodes = 0
        levels = []
        while len(starts):
            open_bits = _smear_bits_right(keys[starts] ^ keys[ends - 1])
            is_internal = open_bits != 0
            num_nodes += len(starts)
            levels.append(
                (starts, open_bits, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            starts = starts[is_internal]
            ends = ends[is_internal]
            splits = _find_bit_split(
                keys, starts, ends, (open_bits[is_internal] >> 1) + 1
            )
            starts = np.column_stack([starts, splits]).ravel()
            ends = np.column_stack([splits, ends]).ravel()
        self.first, self.open_bits, self.child = map(
            np.concatenate, zip(*levels, strict=True)
        )
        self.path = keys[self.first]

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of key pairs under each pair of nodes that differ in at most ``max_distance`` bits.

        A node paired with itself yields each pair of its keys once. Traversal is depth-first to keep memory bounded.
        """
        stack = [(left, right)]
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIRS_PER_BATCH:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2), strict=True)
                continue
            unresolved_bits = self.open_bits[a] | self.open_bits[b]
            within_distance = (
                np.bitwise_count((self.path[a] ^ self.path[b]) & ~unresolved_bits)
                <= max_distance
            )
            is_match = within_distance & (unresolved_bits == 0) & (a != b)
            yield self.first[a[is_match]], self.first[b[is_match]]
            should_descend = within_distance & (unresolved_bits != 0)
            if should_descend.any():
                stack.append(self._descend(a[should_descend], b[should_descend]))

    def _descend(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand the shallower node of each pair. A node paired with itself expands to three pairs of its children."""
        self_pair_child = self.child[a[a == b]]
        a, b = a[a != b], b[a != b]
        swap = self.open_bits[a] < self.open_bits[b]
        child = self.child[np.where(swap, b, a)]
        other = np.where(swap, a, b)
        return (
            np.concatenate(
                [
                    self_pair_child,
                    self_pair_child + 1,
                    self_pair_child,
                    child,
                    child + 1,
                ]
            ),
            np.concatenate(
                [
                    self_pair_child,
                    self_pair_child + 1,
                    self_pair_child + 1,
                    other,
                    other,
                ]
            ),
        )


def _smear_bits_right(bits: np.ndarray) -> np.ndarray:
    """Set every bit below the most significant set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | bits >> shift
    return bits


def _find_bit_split(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Binary-search each range for the first index where ``bit`` differs from its value at the start of the range."""
    low, high = starts, ends - 1
    while (high - low > 1).any():
        middle = (low + high) // 2
        differs = (keys[middle] ^ keys[starts]) & bit != 0
        low = np.where(differs, low, middle)
        high = np.where(differs, middle, high)
    return high
