"""Space-efficient MinHash signatures for all subsequences of a text (Peng, Wang and Deng,
"Near-duplicate sequence search at scale for large language model memorization evaluation", 2023).

In the Cartesian tree of the token hashes, each node is the minimum of its subtree. All subsequences
within that subtree that contain the node therefore share a MinHash value and form one compact window.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tablesieve.llm.arrays import changes, concat_ranges, to_offsets
from tablesieve.llm.words import mix_hash64


class CompactWindows(NamedTuple):
    """Sorted windows, each covering subsequences that start in ``[first, last]`` with their minimum at ``centre``."""

    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray


def find_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> CompactWindows:
    """Find the compact windows of all ``width``-token subsequences in each text, using the leftmost minimum on ties.

    The Cartesian trees of all texts are built top-down, level by level, skipping subtrees narrower than ``width``.
    Tied minima in a subtree are processed together, so repetitive text does not produce a deep tree.
    """
    left = offsets[:-1]
    right = offsets[1:]
    nodes = [np.zeros((3, 0), np.int64)]
    candidates = _find_minimum_candidates(hashes, width)
    while (is_wide_enough := right - left >= width).any():
        left = left[is_wide_enough]
        right = right[is_wide_enough]
        first_candidate = np.searchsorted(candidates, left)
        sizes = np.searchsorted(candidates, right) - first_candidate
        positions = candidates[concat_ranges(first_candidate, sizes)]
        starts = to_offsets(sizes)[:-1]
        values = hashes[positions]
        min_indices = np.flatnonzero(
            values == np.repeat(np.minimum.reduceat(values, starts), sizes)
        )
        subtree = np.searchsorted(starts, min_indices, "right") - 1
        centre = positions[min_indices]
        left_bound = np.maximum(left[subtree], np.append(0, centre[:-1] + 1))
        nodes.append(
            [
                np.maximum(left_bound, centre - width + 1),
                np.minimum(centre, right[subtree] - width),
                centre,
            ]
        )
        left = np.sort(np.append(left, centre + 1))
        right = np.sort(np.append(right, centre))
    windows = np.concatenate(nodes, axis=1)
    windows = windows[:, windows[0] <= windows[1]]
    return CompactWindows(*windows[:, np.argsort(windows[0])])


def _find_minimum_candidates(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions that could hold the minimum of a ``width``-token subsequence.

    A position qualifies if it has no smaller hash nearby on at least one side.
    """
    if width < 2:
        return np.arange(len(hashes))
    num_doublings = width.bit_length() - 2
    radius = 2**num_doublings
    rolling_min = np.pad(hashes, radius)
    for step in 2 ** np.arange(num_doublings):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    return np.flatnonzero(
        hashes <= np.maximum(rolling_min[: len(hashes)], rolling_min[radius + 1 :])
    )


def compute_band_signatures(
    tokens: np.ndarray, offsets: np.ndarray, width: int, seeds: Sequence[int]
) -> tuple[np.ndarray, CompactWindows]:
    """Return LSH band signatures, combining one MinHash per seed, and the compact window for each signature.

    An interval join intersects the compact windows of all hash functions. Centres come from the first function.
    """
    multipliers = mix_hash64(np.array(seeds, np.uint64) + 1) | 1
    trees = [
        find_compact_windows((tokens * factor >> 32).astype(np.uint32), offsets, width)
        for factor in multipliers
    ]
    first, last = (
        np.sort(np.concatenate(bounds))
        for bounds in zip(*(tree[:2] for tree in trees), strict=True)
    )
    first, last = first[changes(first)], last[changes(last)]
    centres = [tree.centre[np.searchsorted(tree.last, first)] for tree in trees]
    signatures = sum(
        mix_hash64(tokens[centre] + factor)
        for centre, factor in zip(centres, multipliers, strict=True)
    )
    return signatures, CompactWindows(first, last, centres[0])
