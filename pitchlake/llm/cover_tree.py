"""Exact maximum inner product search between two cover trees, for the vectors in a single task.

Based on Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014). Each node is a ball
centred on one of its points. For balls around q and p with radii r and s, no inner product exceeds

    <q, p> + r |p| + s |q| + r s,

so a node pair is pruned if this bound is below the lowest k-th best score in the query node.
"""

from __future__ import annotations

import numpy as np

from pitchlake.llm.arrays import concat_ranges

_RADIUS_SHRINK_FACTOR = 1.3
_LEAF_POINTS = 64
_MAX_CELLS_PER_BATCH = 1 << 20
_NO_SCORE = np.iinfo(np.int64).min
# Relative tolerance added to bounds so that rounding errors never prune a true result.
_EPSILON = 1e-9


class CoverTree:
    """A cover tree over integer vectors.

    A node's children cover it with balls whose radius is `_RADIUS_SHRINK_FACTOR` times smaller and
    whose centres are more than that radius apart. Node 0 is the root.
    ``order[start : start + size]`` lists a node's point indices, centre first.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.arange(len(vectors))
        self.points = vectors.astype(np.float64)
        spans = [(0, len(vectors))]
        radii = []
        children = []
        for start, size in spans:
            members = self.order[start : start + size]
            centred_points = self.points[members] - self.points[members[0]]
            radii.append(np.linalg.norm(centred_points, axis=1).max())
            first_child = len(spans)
            if size > _LEAF_POINTS and radii[-1] > 0:
                assignments = _assign_centres(
                    centred_points, radii[-1] / _RADIUS_SHRINK_FACTOR
                )
                members[:] = members[np.argsort(assignments, kind="stable")]
                sizes = np.unique(assignments, return_counts=True)[1]
                spans.extend(zip(start + np.cumsum(sizes) - sizes, sizes))
            children.append((first_child, len(spans) - first_child))
        self.starts, self.sizes = np.array(spans).T
        self._first_child, self._child_counts = np.array(children).T
        self.is_leaf = self._child_counts == 0
        self.radii = np.array(radii)
        self.centres = self.points[self.order[self.starts]]
        self.norms = np.linalg.norm(self.centres, axis=1)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of all the given nodes."""
        return concat_ranges(self._first_child[nodes], self._child_counts[nodes])

    def opened(self, nodes: np.ndarray, radius_threshold: float) -> np.ndarray:
        """Return ``nodes``, replacing internal nodes above the radius threshold with their children."""
        should_expand = ~self.is_leaf[nodes] & (self.radii[nodes] > radius_threshold)
        return np.concatenate(
            (nodes[~should_expand], self.children(nodes[should_expand]))
        )

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points in the given nodes."""
        return self.order[concat_ranges(self.starts[nodes], self.sizes[nodes])]


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily assign each point to a centre within ``radius``. Uncovered points become centres."""
    sq_norms = np.einsum("ij,ij->i", points, points)
    assignments = np.full(len(points), -1)
    for centre in range(len(points)):
        if assignments[centre] < 0:
            sq_distances = (
                sq_norms[centre:]
                + sq_norms[centre]
                - 2 * (points[centre:] @ points[centre])
            )
            assignments[centre:][
                (sq_distances <= radius**2) & (assignments[centre:] < 0)
            ] = centre
    return assignments


class DualTreeSearch:
    """Find the top ``k`` points for each query, excluding points with the query's label.

    Points are ranked by score, with ties broken by index. After construction, ``best`` holds their
    indices, padded with -1 if there are too few, and ``scores`` holds their exact inner products.
    ``compared`` counts the point pairs evaluated after pruning.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        query_labels: np.ndarray,
        data_labels: np.ndarray,
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._query_labels = query_labels
        self._data_labels = data_labels
        max_norms = [
            np.linalg.norm(tree.points, axis=1).max() for tree in (queries, data)
        ]
        if max_norms[0] * max_norms[1] >= 2.0**63 * (1 - _EPSILON):
            raise OverflowError(
                "Inner products of these vectors may not fit in 64 bits."
            )
        self._floats_are_exact = max_norms[0] * max_norms[1] < 2.0**52
        self.best = np.full((len(query_labels), k), -1)
        self.scores = np.full(self.best.shape, _NO_SCORE)
        self.compared = 0
        self._visit(np.array([0]), np.array([0]))

    def _visit(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> None:
        queries, data = self._queries, self._data
        bounds = self._bounds(query_nodes, data_nodes)
        is_leaf = data.is_leaf[data_nodes]
        internal = np.flatnonzero(~is_leaf)
        for column in internal[np.argsort(-bounds[:, internal].max(axis=0))]:
            active_nodes = query_nodes[bounds[:, column] >= self._worst(query_nodes)]
            if len(active_nodes):
                node = data_nodes[[column]]
                self._visit(
                    queries.opened(
                        active_nodes, data.radii[node] / _RADIUS_SHRINK_FACTOR
                    ),
                    data.children(node),
                )
        is_candidate = bounds[:, is_leaf] >= self._worst(query_nodes)[:, None]
        active_nodes = query_nodes[is_candidate.any(axis=1)]
        leaves = data_nodes[is_leaf][is_candidate.any(axis=0)]
        if not queries.is_leaf[active_nodes].all():
            self._visit(queries.opened(active_nodes, 0), leaves)
        elif len(active_nodes):
            rows = queries.members(active_nodes)
            columns = np.sort(data.members(leaves))
            for batch in np.array_split(
                rows, -(-len(rows) * len(columns) // _MAX_CELLS_PER_BATCH)
            ):
                self._compare(batch, columns)

    def _bounds(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        queries, data = self._queries, self._data
        query_norms = queries.norms[query_nodes]
        data_norms = data.norms[data_nodes]
        max_query_norms = (query_norms + queries.radii[query_nodes]) * (1 + _EPSILON)
        left = np.column_stack(
            (queries.centres[query_nodes], max_query_norms, -query_norms)
        )
        right = np.column_stack(
            (data.centres[data_nodes], data_norms + data.radii[data_nodes], data_norms)
        )
        return left @ right.T

    def _worst(self, query_nodes: np.ndarray) -> np.ndarray:
        sizes = self._queries.sizes[query_nodes]
        kth_scores = self.scores[self._queries.members(query_nodes), -1]
        return np.minimum.reduceat(kth_scores, np.cumsum(sizes) - sizes)

    def _compare(self, rows: np.ndarray, columns: np.ndarray) -> None:
        if self._floats_are_exact:
            scores = (self._queries.points[rows] @ self._data.points[columns].T).astype(
                np.int64
            )
        else:
            scores = self._queries.vectors[rows] @ self._data.vectors[columns].T
        self.compared += scores.size
        scores[self._query_labels[rows, None] == self._data_labels[columns]] = _NO_SCORE
        batch_top_k = _top_k_indices(scores, min(self._k, len(columns)))
        scores = np.hstack(
            (self.scores[rows], np.take_along_axis(scores, batch_top_k, axis=1))
        )
        points = np.hstack((self.best[rows], columns[batch_top_k]))
        merged_top_k = np.lexsort((points, ~scores), axis=1)[:, : self._k]
        self.scores[rows] = np.take_along_axis(scores, merged_top_k, axis=1)
        self.best[rows] = np.take_along_axis(points, merged_top_k, axis=1)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, breaking ties by lowest index."""
    kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_scores
    is_tied = scores == kth_scores
    ties_needed = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(is_above | (is_tied & (is_tied.cumsum(axis=1) <= ties_needed)))[
        1
    ].reshape(-1, k)
