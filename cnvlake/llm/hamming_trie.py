"""Binary tries of 64-bit fingerprints, with a self-join on Hamming distance."""

import numpy as np

_CHUNK_PAIRS = 1 << 16


class Tries:
    """Path-compressed binary tries: trie `i` holds the distinct values `fingerprints[offsets[i]:offsets[i + 1]]`.

    With n leaves in sorted order, internal node `n + i` branches between leaves `i` and `i + 1`. Each node
    stores masks of the bits that are set, and the bits that are clear, in all its leaves. These cover its
    prefix and any other bits that its leaves have in common.
    """

    def __init__(self, fingerprints: np.ndarray, offsets: np.ndarray):
        num_leaves = len(fingerprints)
        trie_ids = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
        self.leaves = fingerprints[np.lexsort([fingerprints.view(np.uint64), trie_ids])]
        bits = self.leaves.view(np.uint64)
        branch_heights = np.where(
            trie_ids[:-1] == trie_ids[1:], _bit_length(bits[:-1] ^ bits[1:]), 0
        )

        self._height = np.concatenate([np.zeros(num_leaves, np.uint8), branch_heights])
        self._set = np.tile(bits, 2)
        self._clear = np.tile(~bits, 2)
        self._first = np.tile(np.arange(num_leaves), 2)
        self._last = np.tile(np.arange(num_leaves), 2)
        self._children = np.zeros((2, 2 * num_leaves), np.int64)
        subtree_by_start = np.arange(num_leaves)
        subtree_by_end = np.arange(num_leaves)
        for height in np.unique(branch_heights[branch_heights > 0]):
            splits = np.flatnonzero(branch_heights == height)
            node = num_leaves + splits
            left = subtree_by_end[splits]
            right = subtree_by_start[splits + 1]
            self._children[:, node] = left, right
            self._set[node] = self._set[left] & self._set[right]
            self._clear[node] = self._clear[left] & self._clear[right]
            self._first[node], self._last[node] = self._first[left], self._last[right]
            subtree_by_start[self._first[node]] = subtree_by_end[self._last[node]] = (
                node
            )

    def self_join(self, max_distance: int) -> np.ndarray:
        """Return the smallest leaf index in each leaf's connected component.

        Leaves of the same trie are linked if their Hamming distance is at most `max_distance`.

        Two leaves have a unique lowest common ancestor, so traversal starts from the children of every internal
        node. A node pair is pruned once the lower bound on its distance exceeds `max_distance`, or once all its
        leaves are already connected. Otherwise the higher node is expanded. `visited` counts the pairs examined.
        """
        roots = np.arange(len(self.leaves))
        subtree_labels = self._united(roots)
        internal_nodes = np.flatnonzero(self._height)
        pending = _chunk_pairs(
            self._children[
                :, internal_nodes[np.argsort(self._height[internal_nodes])[::-1]]
            ]
        )
        self.visited = 0
        while pending:
            left, right = pending.pop()
            self.visited += len(left)
            min_distance = np.bitwise_count(
                self._set[left] & self._clear[right]
                | self._clear[left] & self._set[right]
            )
            is_candidate = (min_distance <= max_distance) & (
                subtree_labels[left] != subtree_labels[right]
            )
            left = left[is_candidate]
            right = right[is_candidate]
            upper, lower = np.where(
                self._height[left] < self._height[right], [right, left], [left, right]
            )
            is_link = self._height[upper] == 0
            if is_link.any():
                roots = _union_components(roots, upper[is_link], lower[is_link])
                subtree_labels = self._united(roots)
            pending += _chunk_pairs(
                np.stack(
                    [
                        self._children[:, upper[~is_link]].ravel(),
                        np.tile(lower[~is_link], 2),
                    ]
                )
            )
        return roots

    def _united(self, roots: np.ndarray) -> np.ndarray:
        """Label each node with the component root shared by all its leaves, or a unique negative id if they differ."""
        run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
        return np.where(
            run_ids[self._first] == run_ids[self._last],
            roots[self._first],
            ~np.arange(len(self._first)),
        )


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> np.uint64(shift)
    return np.bitwise_count(values)


def _chunk_pairs(pairs: np.ndarray) -> list[np.ndarray]:
    return [
        pairs[:, start : start + _CHUNK_PAIRS]
        for start in range(0, pairs.shape[1], _CHUNK_PAIRS)
    ]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
