"""A cover tree (Beygelzimer et al. 2006) for maximum inner product search within score windows.

Adding one dimension gives all candidates the same norm without changing any inner product (Bachrach et al.
2014). On that sphere a node's covering radius is an angle. A query's angle to the node's centre, plus or
minus that radius, gives lower and upper bounds on all scores in the subtree.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from cnvlake.llm.vectors import LONG, exact_inner_products

# From one level to the next, the covering radius shrinks by this factor.
BASE = 1.3
# For groups up to this size, exact scoring is cheaper than computing bounds.
_LEAF_SIZE = 8
_CHUNK_ROWS = 128
# Angular tolerance, well above rounding error. Points closer than this are indistinguishable.
_TOLERANCE = 1e-5


class Node(NamedTuple):
    """Leaf rows to score exactly, and subtrees with their centre rows (`centres`) and covering `radii` in radians."""

    leaves: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    children: list["Node"]


class TopKBuffer:
    """The running top `k` rows for each query and score window, where windows range from `lows` to `highs`.

    Rows are ranked by descending score, with ties broken by ascending row index.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int):
        self._floors = lows.copy()
        self._highs = highs
        self._k = k
        self._scores = np.full((*lows.shape, k), LONG.min)
        self._rows = np.full((*lows.shape, k), LONG.max)
        self.verified = 0

    def want(
        self, queries: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return, for each query, whether a score within the bounds could still enter one of its top-k lists."""
        floors = self._floors[queries]
        highs = self._highs[queries]
        return (
            (upper[:, None] >= floors) & (lower[:, None] <= highs) & (floors <= highs)
        ).any(axis=1)

    def offer(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        pair_filter: Callable,
    ) -> None:
        """Merge a matrix of exact scores into the buffer. `pair_filter` selects the eligible (query, row) pairs."""
        self.verified += scores.size
        query, row = np.nonzero(scores >= self._floors[queries].min(axis=1)[:, None])
        query, row, score = queries[query], rows[row], scores[query, row]
        qualifies = (self._floors[query] <= score[:, None]) & (
            score[:, None] <= self._highs[query]
        )
        qualifies &= (score[:, None] > self._scores[query, :, -1]) | (
            row[:, None] < self._rows[query, :, -1]
        )
        pair, window = np.nonzero(qualifies & pair_filter(query, row)[:, None])

        all_scores = self._scores.reshape(-1, self._k)
        all_rows = self._rows.reshape(-1, self._k)
        list_ids = query[pair] * self._floors.shape[1] + window
        updated_ids = np.unique(list_ids)
        list_ids = np.concatenate([list_ids, updated_ids.repeat(self._k)])
        score = np.concatenate([score[pair], all_scores[updated_ids].ravel()])
        row = np.concatenate([row[pair], all_rows[updated_ids].ravel()])
        order = np.lexsort([row, ~score, list_ids])
        top_k = order[
            list_ids[order].searchsorted(updated_ids)[:, None] + np.arange(self._k)
        ]
        all_scores[updated_ids], all_rows[updated_ids] = score[top_k], row[top_k]
        np.maximum(self._floors, self._scores[:, :, -1], out=self._floors)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, window, row and score of every entry."""
        filled = np.nonzero(self._rows != LONG.max)
        return *filled[:2], self._rows[filled], self._scores[filled]


class CoverTree:
    """A cover tree over the rows of an integer matrix."""

    def __init__(self, vectors: np.ndarray):
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        max_squared_norm = max(squared_norms.max(), 1)
        self._vectors = vectors
        self._norm = math.sqrt(max_squared_norm)
        self.points = (
            np.column_stack([vectors, np.sqrt(max_squared_norm - squared_norms)])
            / self._norm
        )
        self.root = self._node(np.arange(len(vectors)))

    def search(
        self, queries: np.ndarray, top_k: TopKBuffer, pair_filter: Callable
    ) -> None:
        """Fill `top_k` for all `queries` in one best-first traversal, expanding the node with the highest bound.

        A node is pruned for a query unless its bounds overlap a score window at or above the current top-k cutoff.
        """
        norms = np.linalg.norm(queries.astype(np.float64), axis=1)
        directions = queries / np.maximum(norms, 1)[:, None]
        unbounded = np.full(len(queries), np.inf)
        tiebreaker = count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                self.root,
                np.arange(len(queries)),
                -unbounded,
                unbounded,
            )
        ]
        while heap:
            _, _, node, active, lower, upper = heapq.heappop(heap)
            active = active[top_k.want(active, lower, upper)]
            if not len(active):
                continue
            for start in range(0, len(node.leaves), _CHUNK_ROWS):
                rows = node.leaves[start : start + _CHUNK_ROWS]
                top_k.offer(
                    active,
                    rows,
                    exact_inner_products(queries[active], self._vectors[rows]),
                    pair_filter,
                )

            angles = _angle(self.points[node.centres, :-1] @ directions[active].T)
            max_cos = (
                np.cos(np.maximum(angles - node.radii[:, None], 0)) + _TOLERANCE**2
            )
            min_cos = (
                np.cos(np.minimum(angles + node.radii[:, None], np.pi)) - _TOLERANCE**2
            )
            bounds = (
                np.stack([min_cos, max_cos], axis=1) * norms[active] * self._norm
            ).clip(LONG.min, LONG.max)
            for child, child_max_cos, (lower, upper) in zip(
                node.children, max_cos, bounds
            ):
                heapq.heappush(
                    heap,
                    (
                        -child_max_cos.max(),
                        next(tiebreaker),
                        child,
                        active,
                        lower,
                        upper,
                    ),
                )

    def _node(self, members: np.ndarray) -> Node:
        """Build the subtree centred on the first of `members`, skipping levels that would have a single child."""
        max_distance = 2 * math.sin(self._radius(members) / 2)
        if max_distance > 2 * _TOLERANCE:
            groups = list(
                self._cover(
                    members,
                    BASE ** math.floor(math.log(max_distance - 1.5 * _TOLERANCE, BASE)),
                )
            )
        else:
            groups = list(members[:, None])
        subtrees = [group for group in groups if len(group) > _LEAF_SIZE]
        return Node(
            np.sort(
                np.concatenate(
                    [
                        members[:0],
                        *(group for group in groups if len(group) <= _LEAF_SIZE),
                    ]
                )
            ),
            np.array([group[0] for group in subtrees], np.int64),
            np.array([self._radius(group) for group in subtrees]),
            [self._node(group) for group in subtrees],
        )

    def _radius(self, members: np.ndarray) -> float:
        return (
            _angle((self.points[members] @ self.points[members[0]]).min()) + _TOLERANCE
        )

    def _cover(self, members: np.ndarray, distance: float) -> Iterator[np.ndarray]:
        """Yield groups within `distance` of their centre (the first member). Centres are more than `distance` apart."""
        while len(members):
            is_near = (
                self.points[members[:_CHUNK_ROWS]] @ self.points[members].T
                >= 1 - distance**2 / 2
            )
            is_unassigned = np.ones(len(members), bool)
            for centre, is_neighbour in enumerate(is_near):
                if is_unassigned[centre]:
                    yield members[is_neighbour & is_unassigned]
                    is_unassigned &= ~is_neighbour
            members = members[is_unassigned]


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
