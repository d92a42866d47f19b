"""A hierarchical index for Hamming distance search (Tang et al., EDBT 2015).

Adjacent codes in Gray order share many bits. Each internal node stores the bits common to all its
children, which store only the remaining bits. A search accumulates the distance top-down, so it
compares each shared bit once per subtree and prunes a subtree once the distance exceeds the limit.
"""

from collections.abc import Iterator

import numpy as np

FAN_OUT = 4
QUERY_BATCH_SIZE = 1024
ALL_BITS = np.uint64(2**64 - 1)

_DOUBLING_SHIFTS = (1, 2, 4, 8, 16, 32)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in _DOUBLING_SHIFTS:
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A tree over leaves in Gray order. Each leaf's mask selects which ``bits`` are compared."""

    def __init__(self, bits: np.ndarray, masks: np.ndarray) -> None:
        self._levels = []
        while len(bits) > FAN_OUT:
            group_starts = np.arange(0, len(bits), FAN_OUT)
            shared_ones = np.bitwise_and.reduceat(bits & masks, group_starts)
            shared_mask = shared_ones | np.bitwise_and.reduceat(
                ~bits & masks, group_starts
            )
            self._levels.append(
                (bits, masks & ~shared_mask.repeat(FAN_OUT)[: len(bits)])
            )
            bits, masks = shared_ones, shared_mask
        self._levels.append((bits, masks))

    @classmethod
    def of_codes(cls, codes: np.ndarray) -> "GrayIndex":
        """Build an index with one leaf per full code. ``codes`` must be in Gray order."""
        return cls(codes, np.full_like(codes, ALL_BITS))

    @classmethod
    def of_ranges(cls, start_ranks: np.ndarray) -> "GrayIndex":
        """Build an index with one leaf per range of Gray ranks, given ascending range starts.

        Codes whose ranks share a bit prefix also share a prefix of the same length.
        """
        varying_bits = start_ranks ^ np.append(start_ranks[1:] - 1, ALL_BITS)
        for shift in _DOUBLING_SHIFTS:
            varying_bits |= varying_bits >> shift
        return cls(start_ranks ^ (start_ranks >> 1), ~varying_bits)

    def search(
        self, queries: np.ndarray, max_distance: int, exact_mask: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and leaf indices for the pairs within ``max_distance``.

        A leaf matches only if it equals the query on every bit set in ``exact_mask``.
        """
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            query_idx = np.arange(start, min(start + QUERY_BATCH_SIZE, len(queries)))
            node_idx = np.zeros_like(query_idx)
            distance = np.zeros(len(query_idx), np.uint8)
            for bits, masks in reversed(self._levels):
                children = node_idx[:, None] * FAN_OUT + np.arange(FAN_OUT)
                parent, child = np.nonzero(children < len(bits))
                query_idx = query_idx[parent]
                node_idx = children[parent, child]
                diff_bits = (queries[query_idx] ^ bits[node_idx]) & masks[node_idx]
                distance = distance[parent] + np.bitwise_count(diff_bits)
                keep = (distance <= max_distance) & (
                    diff_bits & np.uint64(exact_mask) == 0
                )
                query_idx = query_idx[keep]
                node_idx = node_idx[keep]
                distance = distance[keep]
            yield query_idx, node_idx
