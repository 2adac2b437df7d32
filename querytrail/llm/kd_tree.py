"""Balanced kd-trees for low-dimensional points, with vectorised construction and search."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A complete kd-tree in heap order, with the root at index 1 and a bounding box per leaf.

    Points on a splitting plane are assigned by a tie-breaker value, so duplicate points are still
    distributed evenly across leaves.
    """

    axes: np.ndarray
    planes: np.ndarray
    ties: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, tie_breakers: np.ndarray, depth: int
    ) -> "KdTree":
        """Build a tree from at least ``2 ** depth`` points by median splits on the widest axis."""
        axes = [np.zeros(1, int)]
        planes = [np.zeros(1)]
        plane_ties = [tie_breakers[:1]]
        high = np.full((1, points.shape[1]), np.inf)
        low = -high
        for level in range(depth):
            offsets = len(points) * np.arange((2 << level) + 1) >> level + 1
            starts = offsets[:-1:2]
            midpoints = offsets[1::2]
            nodes = np.arange(1 << level)
            extent = np.maximum.reduceat(points, starts) - np.minimum.reduceat(
                points, starts
            )
            axis = extent.argmax(axis=1)
            node = np.repeat(nodes, np.diff(offsets[::2]))
            order = np.lexsort(
                (tie_breakers, points[np.arange(len(points)), axis[node]], node)
            )
            points = points[order]
            tie_breakers = tie_breakers[order]
            axes.append(axis)
            planes.append(points[midpoints, axis])
            plane_ties.append(tie_breakers[midpoints])
            low = np.repeat(low, 2, axis=0)
            high = np.repeat(high, 2, axis=0)
            high[2 * nodes, axis] = low[2 * nodes + 1, axis] = planes[-1]
        return cls(*map(np.concatenate, (axes, planes, plane_ties)), low, high)

    @property
    def leaves(self) -> int:
        return len(self.low)

    def leaf_of(self, points: np.ndarray, tie_breakers: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            coord = points[np.arange(len(points)), self.axes[node]]
            plane = self.planes[node]
            node = 2 * node + (
                (coord > plane) | (coord == plane) & (tie_breakers >= self.ties[node])
            )
        return node - self.leaves

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return squared distances from each point (row) to each leaf's bounding box (column)."""
        sq_distances = np.zeros((len(points), self.leaves))
        for coord, low, high in zip(points.T[:, :, None], self.low.T, self.high.T):
            sq_distances += np.square(np.clip(coord, low, high) - coord)
        return sq_distances
