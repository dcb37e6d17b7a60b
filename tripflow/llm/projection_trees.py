"""A forest of random-projection trees with spill (Dasgupta and Freund, 2008; Liu et al., 2004), for unit vectors.

Each node splits along its own random direction, and a vector close to the split is assigned to both children. The
upper nodes split at the median of a sample. Once a node has too few sample points, its subtree splits through the
node's centroid for as many levels as its share of the corpus needs, so the forest's size does not grow with the corpus.
"""

from dataclasses import dataclass
from math import acos, ceil, cos, log2, sqrt

import numpy as np

from tripflow.llm.tasks import splitmix64

# Spill margin on each side of a split, relative to the typical projected distance of a pair at the threshold.
_SPILL = 0.16
# A node becomes a leaf if every direction tried spills more than this fraction: its vectors are too close to split.
_DIRECTIONS_TRIED, _MAX_SPILLED = 4, 0.3
_DIRECTIONS = 512
_MIN_SAMPLE_PER_NODE = 64
_MIN_TREES = 4
_TRIAL_PAIRS = 2048
_CORE_CANDIDATES = 1024


@dataclass(frozen=True)
class Tree:
    """A tree stored as per-node arrays: split pivot, salt that selects the direction, children and leaf depth.

    A node that is its own child represents an entire implicit subtree.
    """

    pivots: np.ndarray
    salts: np.ndarray
    children: np.ndarray
    depths: np.ndarray


class Forest:
    """A forest with enough trees that a pair at exactly ``threshold`` shares a leaf with probability ``recall``.

    ``sample`` represents ``count`` vectors. Dense clusters of near duplicates in it that would overflow a leaf become
    *cores*: balls with a radius of half the threshold angle, whose members all match by the triangle inequality.
    """

    def __init__(
        self,
        sample: np.ndarray,
        count: int,
        threshold: float,
        recall: float,
        leaf_size: int,
    ):
        self._random = np.random.default_rng(sample.shape[1])
        self._directions = self._random.standard_normal((_DIRECTIONS, sample.shape[1]))
        self._margin = _SPILL * sqrt(2 - 2 * threshold)
        self._sample_per_leaf = leaf_size * len(sample) / count
        self._core_cosine = cos(acos(threshold) / 2) + 1e-9
        self._centres = self._core_centres(sample, threshold)
        self.trees: list[Tree] = []

        non_core_sample = sample[self.cores(sample) == 0]
        pairs = self._trial_pairs(
            non_core_sample if len(non_core_sample) else self._directions, threshold
        )
        is_found = np.zeros(_TRIAL_PAIRS, bool)
        while is_found.mean() < recall or (
            len(self.trees) < _MIN_TREES and self.trees[0].depths.any()
        ):
            self.trees.append(self._grown(non_core_sample))
            (rows, paths), (other_rows, other_paths) = (
                self._descend(self.trees[-1], vectors) for vectors in pairs
            )
            is_found[
                rows[
                    np.isin(
                        splitmix64(paths) + splitmix64(rows),
                        splitmix64(other_paths) + splitmix64(other_rows),
                    )
                ]
            ] = True

    def cores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the one-based index of the first core that contains each vector, or 0 if none does."""
        in_core = vectors @ self._centres.T >= self._core_cosine
        return np.column_stack([~in_core.any(axis=1), in_core]).argmax(axis=1)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (vector index, leaf id) pairs for every leaf that a vector reaches in any tree."""
        assignments = [self._descend(tree, vectors) for tree in self.trees]
        rows = np.concatenate([rows for rows, _ in assignments])
        leaf_ids = [
            splitmix64(splitmix64(paths) + tree.salts[0])
            for tree, (_, paths) in zip(self.trees, assignments)
        ]
        leaf_ids = np.concatenate(leaf_ids).view(np.int64)
        order = np.lexsort([leaf_ids, rows])
        return rows[order], leaf_ids[order]

    def _direction(self, paths: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return self._directions[splitmix64(splitmix64(paths) ^ salts) % _DIRECTIONS]

    def _descend(
        self, tree: Tree, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route vectors to leaves and return their row indices and paths. A path is a 1 followed by a bit per branch."""
        rows, nodes, paths = (
            np.arange(len(vectors)),
            np.zeros(len(vectors), int),
            np.ones(len(vectors), np.uint64),
        )
        for depth in range(tree.depths.max()):
            is_internal = depth < tree.depths[nodes]
            directions = self._direction(paths, tree.salts[nodes])
            offsets = np.einsum(
                "ij,ij->i", vectors[rows] - tree.pivots[nodes], directions
            )
            branch_masks = [
                is_internal & (offsets < self._margin),
                is_internal & (offsets >= -self._margin),
            ]
            rows = np.concatenate(
                [rows[~is_internal], *(rows[mask] for mask in branch_masks)]
            )
            paths = np.concatenate(
                [
                    paths[~is_internal],
                    *(
                        paths[mask] << 1 | branch
                        for branch, mask in enumerate(branch_masks)
                    ),
                ]
            )
            nodes = np.concatenate(
                [
                    nodes[~is_internal],
                    *(
                        tree.children[nodes[mask], branch]
                        for branch, mask in enumerate(branch_masks)
                    ),
                ]
            )
        return rows, paths

    def _grown(self, sample: np.ndarray) -> Tree:
        nodes = []

        def build_subtree(points: np.ndarray, path: int, depth: int) -> int:
            node_id = len(nodes)
            salts = self._random.integers(
                2**63, size=_DIRECTIONS_TRIED, dtype=np.uint64
            )
            levels = (
                ceil(log2(len(points) / self._sample_per_leaf))
                if len(points) > self._sample_per_leaf
                else 0
            )
            centroid = points.sum(axis=0) / max(len(points), 1)
            should_fit_split = levels and len(points) >= _MIN_SAMPLE_PER_NODE
            nodes.append(
                (
                    centroid,
                    salts[0],
                    (node_id, node_id),
                    depth if should_fit_split else depth + levels,
                )
            )
            for salt in salts if should_fit_split else ():
                projections = points @ self._direction(np.array([path]), salt)[0]
                median_index = np.argsort(projections)[len(points) // 2]
                offsets = projections - projections[median_index]
                if np.mean(np.abs(offsets) <= self._margin) <= _MAX_SPILLED:
                    subsets = (
                        points[offsets < self._margin],
                        points[offsets >= -self._margin],
                    )
                    children = tuple(
                        build_subtree(subset, 2 * path + branch, depth + 1)
                        for branch, subset in enumerate(subsets)
                    )
                    nodes[node_id] = points[median_index], salt, children, depth + 1
                    break
            return node_id

        build_subtree(sample, 1, 0)
        pivots, *other_fields = map(np.array, zip(*nodes))
        return Tree(pivots.astype(np.float32), *other_fields)

    def _core_centres(self, sample: np.ndarray, threshold: float) -> np.ndarray:
        centres = []
        size_threshold = max(self._sample_per_leaf, _MIN_SAMPLE_PER_NODE)
        for candidate in sample[:_CORE_CANDIDATES]:
            if (
                len(neighbours := sample[sample @ candidate >= threshold])
                > size_threshold
            ):
                centre = unit_vectors(neighbours.sum(axis=0, keepdims=True))[0]
                if (
                    in_core := sample @ centre >= self._core_cosine
                ).sum() > size_threshold:
                    centres.append(centre)
                    sample = sample[~in_core]
        return np.reshape(centres, (-1, sample.shape[1]))

    def _trial_pairs(
        self, sample: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample vectors and pair each with a randomly rotated copy at a cosine similarity of ``threshold``."""
        vectors = unit_vectors(self._random.choice(sample, _TRIAL_PAIRS))
        if vectors.shape[1] == 1:
            return vectors, vectors
        orthogonal = self._random.standard_normal(vectors.shape)
        orthogonal = unit_vectors(
            orthogonal - vectors * np.einsum("ij,ij->i", orthogonal, vectors)[:, None]
        )
        return vectors, threshold * vectors + sqrt(1 - threshold**2) * orthogonal


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero rows in double precision, avoiding overflow."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
