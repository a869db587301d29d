"""The inverted multi-index of Babenko and Lempitsky (2012), for batches of unit vectors.

Each half of a vector has its own codebook, and a pair of codewords defines a cell. The squared
distance to a cell is the sum of the squared distances to its two codewords, so the nearest cells
can be enumerated in order from two sorted sequences without scanning the whole grid.
"""

from dataclasses import dataclass

import numpy as np

_MAX_LLOYD_ITERATIONS = 50


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)
    )


def _train_codebook(points: np.ndarray, max_codewords: int) -> np.ndarray:
    """Run k-means with farthest-first seeding, so duplicate points use only one codeword."""
    seeds = [0]
    min_distances = np.full(len(points), np.inf)
    while len(seeds) < max_codewords:
        min_distances = np.minimum(
            min_distances, ((points - points[seeds[-1]]) ** 2).sum(1)
        )
        if not min_distances.any():
            break
        seeds.append(int(min_distances.argmax()))
    centroids, labels = points[seeds], None
    for _ in range(_MAX_LLOYD_ITERATIONS):
        prev_labels = labels
        labels = _squared_distances(points, centroids).argmin(1)
        if np.array_equal(prev_labels, labels):
            break
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """The codebooks of the two halves. Cell ``i * len(second) + j`` pairs codewords i and j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, codewords: int) -> "MultiIndex":
        """Train up to ``codewords`` centroids per half from vectors of even dimension."""
        return cls(*(_train_codebook(half, codewords) for half in np.hsplit(sample, 2)))

    def _distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.hsplit(vectors, 2)
        return _squared_distances(first_half, self.first), _squared_distances(
            second_half, self.second
        )

    def detours(
        self,
        queries: np.ndarray,
        targets: np.ndarray,
        pairs: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        """For each index pair, return the slack the query needs to probe the target's cell."""
        query_idx, target_idx = pairs
        return sum(
            query_dists[query_idx, target_dists.argmin(1)[target_idx]]
            - query_dists.min(1)[query_idx]
            for query_dists, target_dists in zip(
                self._distances(queries), self._distances(targets)
            )
        )

    def traverse(
        self, vectors: np.ndarray, slack: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells to probe for each vector, nearest first, and the count per vector.

        A cell is probed if its squared distance is within ``slack`` of the nearest cell's.

        This is the multi-sequence algorithm, vectorized over the batch. ``cursors[v, i]`` counts
        the cells that vector v has visited with its i-th nearest first codeword. The next cells of
        those rows form the frontier, from which the nearest is selected.
        """
        distances = self._distances(vectors)
        first_order, second_order = (
            half.argsort(1, kind="stable") for half in distances
        )
        first_dists, second_dists = (np.sort(half, 1) for half in distances)
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        thresholds = first_dists[:, 0] + second_dists[:, 0] + slack
        cursors = np.zeros(first_dists.shape, np.int64)
        active = np.arange(len(vectors))
        active_per_step = []
        cells = []
        while len(active):
            num_rows = len(cells) + 1
            frontier = (
                first_dists[active, :num_rows]
                + second_dists[active[:, None], cursors[active, :num_rows]]
            )
            in_range = frontier.min(1) <= thresholds[active]
            active = active[in_range]
            row = frontier.argmin(1)[in_range]
            column = second_order[active, cursors[active, row]]
            active_per_step.append(active)
            cells.append(first_order[active, row] * len(self.second) + column)
            cursors[active, row] += 1
        vector_idx = np.concatenate(active_per_step)
        sorted_cells = np.concatenate(cells)[vector_idx.argsort(kind="stable")]
        return sorted_cells, np.bincount(vector_idx, minlength=len(vectors))
