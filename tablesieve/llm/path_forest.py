"""Random split trees for a chosen-path similarity join, and the MinHash sketches of shingle sets they define."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablesieve.llm.arrays import to_binary_array, changes, to_list_array
from tablesieve.llm.batches import Columns
from tablesieve.llm.words import Words

# A sketch stores one byte per sampled token: its value modulo this prime.
_SKETCH_PRIME = 251


@dataclass(frozen=True)
class PathForest:
    """A forest with one split tree per repetition of the join.

    Each node samples a token from each set using its own MinHash function, so two sets match at a node with
    probability equal to their Jaccard similarity. Nodes have 1 / threshold children on average, so a pair at
    the threshold is expected to collide on one path per repetition. Similar pairs whose sketches match
    on fewer than ``min_agreement`` nodes are rare enough to stay within the recall target.
    """

    roots: list[int]
    children: list[list[int]]
    multipliers: np.ndarray
    min_agreement: int

    @classmethod
    def grow(
        cls, threshold: float, recall: float, depth: int, seed: int
    ) -> "PathForest":
        """Add repetitions until a pair at the threshold is found with probability ``recall`` at any split depth."""
        rng, children = np.random.default_rng(seed), []

        def build_subtrees(levels: int) -> tuple[list[int], float]:
            """Return new subtrees for one split and the probability that all paths miss a pair at the threshold."""
            nodes, miss_prob = [], 1.0
            for _ in range(int(1 / threshold + rng.random())):
                child_nodes, child_miss_prob = (
                    build_subtrees(levels - 1) if levels > 1 else ([], 0.0)
                )
                nodes.append(len(children))
                children.append(child_nodes)
                miss_prob *= 1 - threshold * (1 - child_miss_prob)
            return nodes, miss_prob

        # Splitting and the sketch filter each get half of the allowed false negative rate.
        max_miss_prob, roots, miss_prob = (1 - recall) / 2, [], 1.0
        while miss_prob > max_miss_prob:
            nodes, tree_miss_prob = build_subtrees(depth)
            roots, miss_prob = roots + nodes, miss_prob * tree_miss_prob
        multipliers = rng.integers(2**32, size=len(children), dtype=np.uint32) | 1
        hoeffding_margin = math.sqrt(len(children) * -math.log(max_miss_prob) / 2)
        return cls(
            roots,
            children,
            multipliers,
            max(math.floor(threshold * len(children) - hoeffding_margin), 0),
        )

    def sketch(self, shingles: np.ndarray, offsets: np.ndarray) -> Columns:
        """Return each set's 128-bit digest, its tokens at the roots, and a sketch with one byte per node."""
        nonempty_indices = np.flatnonzero(np.diff(offsets))
        starts = offsets[nonempty_indices]
        n_sets = len(offsets) - 1
        digests = np.zeros((n_sets, 2), np.uint64)
        digests[nonempty_indices] = np.stack(
            [ufunc.reduceat(shingles, starts) for ufunc in (np.add, np.bitwise_xor)],
            axis=1,
        )

        shingles32 = shingles.astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        tokens = np.zeros((n_sets, len(self.multipliers)), np.uint32)
        minhashes = [
            np.minimum.reduceat(np.multiply(shingles32, factor, out=permuted), starts)
            for factor in self.multipliers
        ]
        tokens[nonempty_indices] = np.stack(minhashes, axis=1)

        def flatten_with_offsets(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return matrix.ravel(), np.arange(n_sets + 1) * matrix.shape[1]

        return [
            to_binary_array(*flatten_with_offsets(digests)),
            to_list_array(
                *flatten_with_offsets(tokens[:, self.roots].astype(np.int32))
            ),
            to_binary_array(
                *flatten_with_offsets((tokens % _SKETCH_PRIME).astype(np.uint8))
            ),
        ]


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array with per-text offsets."""
    shingles, offsets = Words.of(texts).shingles(width)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:stop].sort()
    is_first = changes(shingles)
    is_first[offsets[offsets < len(shingles)]] = True
    return shingles[is_first], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )
