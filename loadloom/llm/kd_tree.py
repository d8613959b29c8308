"""A two-tier kd-tree: a small top tree that partitions space into cells, and a subtree per shard."""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

YIELD_BATCH_SIZE = 256


class Cells(NamedTuple):
    """The top levels of the tree, indexed like a :class:`KdTree`. A cell's id is its leaf index.

    Each internal node splits its bounding box (``lower`` to ``upper``) along the axis in ``side``.
    """

    side: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, levels: int) -> "Cells":
        """Split the sample to a depth of ``levels``, each time at the median of the widest axis."""
        num_cells = 1 << levels
        split_axes = np.zeros(num_cells, np.int64)
        points_by_node = {1: sample}
        upper = np.full((2 * num_cells, sample.shape[1]), math.inf)
        lower = -upper
        for node in range(1, num_cells):
            points = points_by_node.pop(node)
            left = 2 * node
            right = 2 * node + 1
            split_axes[node] = axis = (
                np.ptp(points, axis=0).argmax() if len(points) else 0
            )
            median = np.median(points[:, axis]) if len(points) else 0
            split_value = np.clip(median, lower[node, axis], upper[node, axis])
            lower[[left, right]], upper[[left, right]] = lower[node], upper[node]
            upper[left, axis] = lower[right, axis] = split_value
            right_mask = points[:, axis] >= split_value
            points_by_node[left], points_by_node[right] = (
                points[~right_mask],
                points[right_mask],
            )
        return cls(split_axes, lower, upper)

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(len(self.side).bit_length() - 1):
            axes = self.side[nodes]
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes] >= self.upper[2 * nodes, axes]
            )
        return nodes

    def within(self, point: np.ndarray, squared_radius: float) -> np.ndarray:
        """Return the cells whose squared distance to ``point`` is at most ``squared_radius``."""
        nodes = np.ones(1, np.int64)
        for _ in range(len(self.side).bit_length() - 1):
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            squared_distances = _squared_box_distances(
                self.lower[nodes], self.upper[nodes], point
            )
            nodes = nodes[squared_distances <= squared_radius]
        return nodes


class KdTree(NamedTuple):
    """A complete binary tree rooted at index 1, where node ``n`` has children ``2n`` and ``2n + 1``.

    Each node covers the ``points`` in its ``span``, with a bounding box from ``lower`` to ``upper``.
    """

    points: np.ndarray
    span: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_points: int) -> tuple["KdTree", np.ndarray]:
        """Build a tree by median splits on the widest axis. Also return the point permutation."""
        num_leaves = 1 << ((len(points) - 1) // max(leaf_points, 2)).bit_length()
        order = np.arange(len(points))
        span = np.zeros((2 * num_leaves, 2), np.int64)
        lower, upper = np.zeros((2, 2 * num_leaves, points.shape[1]))
        span[1] = 0, len(points)
        for node in range(1, 2 * num_leaves):
            start, stop = span[node]
            node_points = points[order[start:stop]]
            lower[node], upper[node] = node_points.min(axis=0), node_points.max(axis=0)
            if node < num_leaves:
                half = (stop - start) // 2
                axis = (upper[node] - lower[node]).argmax()
                order[start:stop] = order[start:stop][
                    np.argpartition(node_points[:, axis], half)
                ]
                span[2 * node : 2 * node + 2] = (start, start + half), (
                    start + half,
                    stop,
                )
        return cls(points[order], span, lower, upper), order

    def neighbours(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of indices and squared distances for all points, nearest first."""
        lower_bounds = _squared_box_distances(self.lower, self.upper, query).tolist()
        heap = [(lower_bounds[1], 1)]
        min_pending = math.inf
        pending_distances = np.full(len(self.points), math.inf)
        while heap:
            _, node = heapq.heappop(heap)
            if 2 * node < len(lower_bounds):
                heapq.heappush(heap, (lower_bounds[2 * node], 2 * node))
                heapq.heappush(heap, (lower_bounds[2 * node + 1], 2 * node + 1))
                continue
            leaf = slice(*self.span[node])
            offsets = self.points[leaf] - query
            pending_distances[leaf] = np.einsum("ij,ij->i", offsets, offsets)
            min_pending = min(min_pending, pending_distances[leaf].min())
            unvisited_bound = heap[0][0] if heap else math.inf
            if min_pending < unvisited_bound:
                ready_indices = np.flatnonzero(pending_distances < unvisited_bound)
                ready_indices = ready_indices[
                    np.argsort(pending_distances[ready_indices])
                ]
                for start in range(0, len(ready_indices), YIELD_BATCH_SIZE):
                    batch_indices = ready_indices[start : start + YIELD_BATCH_SIZE]
                    yield batch_indices, pending_distances[batch_indices]
                pending_distances[ready_indices] = math.inf
                min_pending = pending_distances.min()


def _squared_box_distances(
    lower: np.ndarray, upper: np.ndarray, point: np.ndarray
) -> np.ndarray:
    axis_distances = np.maximum(np.maximum(lower - point, point - upper), 0)
    return np.einsum("ij,ij->i", axis_distances, axis_distances)
