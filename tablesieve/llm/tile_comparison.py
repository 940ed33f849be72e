"""All-pairs comparison within one tile of a bucket: one block of sets against another, or against itself.

A pair can collide in several buckets but is only compared in the lowest one, so each link is counted
exactly once without materializing the edge list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tablesieve.llm.arrays import changes, flatten_bytes, flatten_lists, parent_indices
from tablesieve.llm.batches import Columns
from tablesieve.llm.path_forest import compute_shingle_sets

_MAX_MATRIX_CELLS = 2**22
_SKETCH_PAIRS_PER_BATCH = 2**13


def screen_tiles(tiles: pa.RecordBatch, min_agreement: int) -> Columns:
    """Return ``tile`` and ``member`` for both sides of each pair whose sketches meet ``min_agreement``."""
    members, offsets = flatten_lists(tiles["members"])
    sketches = flatten_bytes(members.field("sketch"))[0].reshape(len(members), -1)
    is_candidate = np.zeros(len(members), np.bool_)
    for left, right, pair_mask in _iter_tile_pairs(members.field("member"), offsets):
        left_idx, right_idx = np.nonzero(pair_mask)
        for start in range(0, len(left_idx), _SKETCH_PAIRS_PER_BATCH):
            a = left_idx[start : start + _SKETCH_PAIRS_PER_BATCH] + left.start
            b = right_idx[start : start + _SKETCH_PAIRS_PER_BATCH] + right.start
            needs_check = ~(is_candidate[a] & is_candidate[b])
            a, b = a[needs_check], b[needs_check]
            is_similar = (sketches[a] == sketches[b]).sum(axis=1) >= min_agreement
            is_candidate[a[is_similar]] = is_candidate[b[is_similar]] = True
    return [
        tiles["tile"].take(parent_indices(np.diff(offsets))[is_candidate]),
        members.field("member").filter(is_candidate),
    ]


def verify_tiles(
    tiles: pa.RecordBatch, threshold: float, shingle_words: int
) -> Columns:
    """Link members by exact Jaccard similarity and return each linked member's key, root key and linked document count."""
    members, offsets = flatten_lists(tiles["members"])
    metadata = members.field("member")
    copies = metadata.field("copies").to_numpy()
    link_counts = np.zeros(len(members), np.int64)
    parents = np.arange(len(members))
    for left, right, pair_mask in _iter_tile_pairs(metadata, offsets):
        shingles, bounds = compute_shingle_sets(
            members.field("text")[left.start : right.stop], shingle_words
        )
        n_shared = _compute_intersection_sizes(
            shingles, np.diff(bounds), pair_mask.shape
        )
        sizes = np.diff(bounds)
        union_sizes = (
            sizes[: pair_mask.shape[0], None] + sizes[-pair_mask.shape[1] :] - n_shared
        )
        adjacency = pair_mask & (n_shared / union_sizes >= threshold)
        link_counts[left] += adjacency @ copies[right]
        link_counts[right] += copies[left] @ adjacency
        _merge_components(parents, left, right, adjacency)
    linked_idx = np.flatnonzero(link_counts)
    return [
        metadata.field("key").take(linked_idx),
        metadata.field("key").take(parents[linked_idx]),
        link_counts[linked_idx],
    ]


def _iter_tile_pairs(
    members: pa.StructArray, offsets: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield each tile's left and right slices and a mask of its assigned pairs. Members must be sorted by block."""
    blocks = members.field("block").to_numpy()
    lower_buckets, bounds = flatten_lists(members.field("lower_buckets"))
    lower_buckets = lower_buckets.to_numpy()
    sizes = np.diff(bounds)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        split = start + np.count_nonzero(blocks[start:stop] == blocks[start])
        left = slice(start, split)
        right = slice(split if split < stop else start, stop)
        pair_mask = np.arange(start, split)[:, None] < np.arange(right.start, stop)
        lower_collisions = _compute_intersection_sizes(
            lower_buckets[bounds[start] : bounds[stop]],
            sizes[start:stop],
            pair_mask.shape,
        )
        yield left, right, pair_mask & (lower_collisions == 0)


def _compute_intersection_sizes(
    values: np.ndarray, sizes: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Compute intersection sizes between the first ``shape[0]`` and last ``shape[1]`` sets by matrix multiplication."""
    order = np.argsort(values, kind="stable")
    is_first = changes(values[order])
    is_shared = ~is_first
    is_shared[:-1] |= ~is_first[1:]
    rows = parent_indices(sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    counts = np.zeros(shape)
    step = max(_MAX_MATRIX_CELLS // len(sizes), 1)
    n_columns = columns[-1] + 1 if len(columns) else 0
    for start_col in range(0, n_columns, step):
        low, high = np.searchsorted(columns, (start_col, start_col + step))
        incidence = np.zeros((len(sizes), min(step, n_columns - start_col)), np.float32)
        incidence[rows[low:high], columns[low:high] - start_col] = 1
        counts += incidence[: shape[0]] @ incidence[-shape[1] :].T
    return counts


def _merge_components(
    parents: np.ndarray, left: slice, right: slice, adjacency: np.ndarray
) -> None:
    """Update ``parents`` in place so each tile member points to the lowest index in its connected component."""
    src, dst = np.nonzero(adjacency)
    src = src + left.start
    dst = dst + right.start
    tile = slice(left.start, right.stop)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents[tile] != (grandparents := parents[parents[tile]])).any():
            parents[tile] = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
