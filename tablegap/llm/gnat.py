"""A geometric near-neighbour access tree (Brin, 1995) over the integer entries of one codebook.

Each node has a few split points, and every other entry is assigned to its nearest split point. The node stores the
range of distances from each split point to each subtree, so a query's distance to one split point bounds its distance
to every subtree.

Squared distances are exact integers. Their roots are rounded conservatively, and a subtree is pruned only if it is
strictly farther than the best entry so far. Results therefore match a brute-force search, including ties.
"""

from typing import NamedTuple

import numpy as np

_SPLIT_POINTS = 16
_MAX_DISTANCE = np.iinfo(np.int64).max


class NearestNeighbours(NamedTuple):
    """Per-query results: the nearest entry's `index`, its `squared` distance, and the distance evaluation count (`measured`)."""

    index: np.ndarray
    squared: np.ndarray
    measured: np.ndarray


class _Node(NamedTuple):
    """A tree node. `low[i, j]` and `high[i, j]` bound the distance from split point i to split point j and its subtree."""

    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: dict[int, "_Node"]


def _squared_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    diffs = points - point
    return np.einsum("ij,ij->i", diffs, diffs)


def sqrt_bounds(squared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact floor and ceiling of the square roots of integers up to 2**62, which can exceed double precision."""
    root = np.sqrt(squared).astype(np.int64)
    root -= root * root > squared
    root += (root + 1) ** 2 <= squared
    return root, root + (root * root < squared)


class Gnat:
    """Finds the nearest entry by Euclidean distance, breaking ties by lowest index. Requires at least one entry."""

    def __init__(self, entries: np.ndarray, split_points: int = _SPLIT_POINTS):
        self._entries = entries
        self._split_points = split_points
        # Deduplicate the entries, since ties always resolve to the first occurrence.
        self._root = self._grow(
            np.sort(np.unique(entries, axis=0, return_index=True)[1])
        )

    def nearest(self, queries: np.ndarray) -> NearestNeighbours:
        num_queries = len(queries)
        result = NearestNeighbours(
            np.zeros(num_queries, np.int64),
            np.full(num_queries, _MAX_DISTANCE),
            np.zeros(num_queries, np.int64),
        )
        self._search(self._root, queries, np.arange(num_queries), result)
        return result

    def _grow(self, entry_indices: np.ndarray) -> _Node:
        """Build a subtree, selecting its split points by farthest-first traversal."""
        points = self._entries[entry_indices]
        split_indices = [0]
        squared = _squared_distances(points, points[0])[None]
        while len(split_indices) < min(self._split_points, len(entry_indices)):
            split_indices.append(squared.min(axis=0).argmax())
            squared = np.vstack(
                [squared, _squared_distances(points, points[split_indices[-1]])]
            )
        clusters = [
            np.flatnonzero(squared.argmin(axis=0) == split)
            for split in range(len(split_indices))
        ]
        floor, ceiling = sqrt_bounds(squared)
        return _Node(
            splits=entry_indices[split_indices],
            low=np.column_stack(
                [floor[:, cluster].min(axis=1) for cluster in clusters]
            ),
            high=np.column_stack(
                [ceiling[:, cluster].max(axis=1) for cluster in clusters]
            ),
            children={
                split: self._grow(
                    entry_indices[cluster[cluster != split_indices[split]]]
                )
                for split, cluster in enumerate(clusters)
                if len(cluster) > 1
            },
        )

    def _search(
        self,
        node: _Node,
        queries: np.ndarray,
        rows: np.ndarray,
        result: NearestNeighbours,
    ) -> None:
        """Update `result` in place for the queries at `rows`, pruning subtrees by their distance lower bounds."""
        lower_bounds = np.zeros((len(rows), len(node.splits)), np.int64)
        squared_to_split = np.full_like(lower_bounds, _MAX_DISTANCE)

        def get_active_mask(split: int) -> np.ndarray:
            return lower_bounds[:, split] ** 2 <= result.squared[rows]

        for split, entry_index in enumerate(node.splits):
            is_active = get_active_mask(split)
            active_rows = rows[is_active]
            squared = _squared_distances(
                queries[active_rows], self._entries[entry_index]
            )
            best_squared = result.squared[active_rows]
            is_better = (squared < best_squared) | (squared == best_squared) & (
                entry_index < result.index[active_rows]
            )
            (
                result.index[active_rows[is_better]],
                result.squared[active_rows[is_better]],
            ) = (entry_index, squared[is_better])
            result.measured[active_rows] += 1
            floor, ceiling = sqrt_bounds(squared[:, None])
            new_bounds = np.maximum(floor - node.high[split], node.low[split] - ceiling)
            lower_bounds[is_active], squared_to_split[is_active, split] = (
                np.maximum(lower_bounds[is_active], new_bounds),
                squared,
            )

        # Search the nearest split point's subtree first, since its entries allow the most pruning.
        nearest_split = squared_to_split.argmin(axis=1)
        for is_nearest in (True, False):
            for split, child in node.children.items():
                if len(
                    active_rows := rows[
                        ((nearest_split == split) == is_nearest)
                        & get_active_mask(split)
                    ]
                ):
                    self._search(child, queries, active_rows, result)
