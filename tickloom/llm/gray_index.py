"""A hierarchical index of 64-bit fingerprints in Gray code order, based on the HA-Index (Tang et al., 2015)."""

from collections.abc import Iterator

import numpy as np

_PAIR_BATCH_SIZE = 2**14


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each code's rank in the reflected Gray code, where consecutive codes differ by a single bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A binary tree over the distinct ``fingerprints``, sorted by Gray rank so that neighbours share many bits.

    A node's *mask* marks the bits shared by all fingerprints in its subtree, and its *pattern* holds their values. The
    Hamming distance between two nodes on the bits in both masks is a lower bound for every pair below them, and it
    tightens with depth as the masks grow. Once it exceeds the search distance, all those pairs are pruned together.
    """

    def __init__(self, fingerprints: np.ndarray):
        _, first_indices = np.unique(gray_rank(fingerprints), return_index=True)
        self.fingerprints = fingerprints[first_indices]
        masks = np.full_like(self.fingerprints, 2**64 - 1)
        patterns = self.fingerprints
        self._levels = [(masks, patterns)]
        while len(masks) > 1:
            left = np.arange(0, len(masks), 2)
            right = np.minimum(left + 1, len(masks) - 1)
            masks = masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
            patterns = patterns[left] & masks
            self._levels.append((masks, patterns))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each fingerprint pair within ``max_distance`` bits once, in batches of bounded size.

        Any two leaves have one lowest common ancestor, so a depth-first search starts from every pair of siblings.
        """
        left_siblings = [np.arange(0, len(masks) - 1, 2) for masks, _ in self._levels]
        stack = [(level, left, left + 1) for level, left in enumerate(left_siblings)]
        while stack:
            level, left, right = stack.pop()
            if len(left) > _PAIR_BATCH_SIZE:
                stack += [
                    (level, *halves)
                    for halves in zip(np.array_split(left, 2), np.array_split(right, 2))
                ]
                continue
            masks, patterns = self._levels[level]
            lower_bounds = np.bitwise_count(
                (patterns[left] ^ patterns[right]) & masks[left] & masks[right]
            )
            candidates = np.flatnonzero(lower_bounds <= max_distance)
            if len(candidates) and level:
                stack.append(
                    (
                        level - 1,
                        *self._child_pairs(
                            level - 1, left[candidates], right[candidates]
                        ),
                    )
                )
            elif len(candidates):
                yield left[candidates], right[candidates]

    def _child_pairs(
        self, level: int, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left = np.add.outer([0, 0, 1, 1], 2 * left).ravel()
        right = np.add.outer([0, 1, 0, 1], 2 * right).ravel()
        in_bounds = right < len(self._levels[level][0])
        return left[in_bounds], right[in_bounds]
