"""Traverse many trees over the same binned rows, using bitmaps with one bit per row and split."""

import numpy as np

from claimsift.functions.vectors import take_unchecked
from claimsift.operators.tree_shapes import TreeStructure

# Beyond these limits on splits per level and on depth, per-row traversal is cheaper than bitmaps.
_MAX_SPLITS = 192
_MAX_LEVELS = 15


class SplitBitmapIndex:
    """A rows-by-features ``bins`` matrix with a lazily cached bitmap of right-going rows per split."""

    def __init__(self, bins: np.ndarray) -> None:
        self.bins = np.asfortranarray(bins)
        self._last_bin = self.bins.max(axis=0, initial=0)
        self._ends = np.cumsum(self._last_bin + np.intp(1))
        self._is_known = np.zeros(self._ends[-1], bool)
        self._goes_right = np.empty((self._ends[-1], (len(bins) + 7) // 8), np.uint8)

    def leaves_in(
        self, tree: TreeStructure, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf index for each of ``rows``, or for all rows by default."""
        is_split = tree.children[:, 0] != np.arange(len(tree.cut))
        path_codes, node_by_code = self._upper_turns(tree, is_split)
        nodes = take_unchecked(
            node_by_code,
            path_codes if rows is None else take_unchecked(path_codes, rows),
        )
        if not take_unchecked(is_split, node_by_code).any():
            return nodes

        flat_bins = self.bins.ravel("F")
        column_offsets = tree.feature * np.intp(len(self.bins))
        active = np.flatnonzero(take_unchecked(is_split, nodes))
        active_nodes, rows = take_unchecked(nodes, active), (
            active if rows is None else take_unchecked(rows, active)
        )
        while len(active):
            goes_right = take_unchecked(
                flat_bins, take_unchecked(column_offsets, active_nodes) + rows
            ) > take_unchecked(tree.cut, active_nodes)
            active_nodes = take_unchecked(
                tree.children, active_nodes + active_nodes + goes_right
            )
            still_active = take_unchecked(is_split, active_nodes)
            if 2 * np.count_nonzero(still_active) < len(active_nodes):
                nodes[active] = active_nodes
                active, active_nodes, rows = (
                    arr.compress(still_active) for arr in (active, active_nodes, rows)
                )
        return nodes

    def _upper_turns(
        self, tree: TreeStructure, is_split: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's bit-encoded path through the top levels, and a code-to-node lookup."""
        path_codes = np.zeros(len(self.bins), np.uint16)
        node_by_code = np.zeros(1, np.intp)
        frontier = np.flatnonzero(is_split[:1])
        node_bitmaps = np.full((1, self._goes_right.shape[1]), 255, np.uint8)
        while len(frontier):
            right_bitmaps = self._right_of(tree.feature[frontier], tree.cut[frontier])
            right_bitmaps &= node_bitmaps
            path_codes += path_codes
            path_codes += np.unpackbits(
                np.bitwise_or.reduce(right_bitmaps), count=len(path_codes)
            )
            node_by_code = tree.children.take(node_by_code, axis=0).ravel()

            sides, parents = np.nonzero(is_split[tree.children[frontier].T])
            frontier = tree.children[frontier[parents], sides]
            if len(frontier) > _MAX_SPLITS or len(node_by_code) == 2**_MAX_LEVELS:
                break
            left_parents = parents[sides == 0]
            parent_bitmaps = node_bitmaps.take(left_parents, axis=0)
            node_bitmaps = right_bitmaps.take(parents, axis=0)
            node_bitmaps[: len(left_parents)] ^= parent_bitmaps
        return path_codes, node_by_code

    def _right_of(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return, for each split, a bitmap of the rows whose bin exceeds the threshold."""
        last_bins = self._last_bin[features]
        cache_indices = (
            self._ends[features] - 1 - (last_bins - np.minimum(thresholds, last_bins))
        )
        for i in np.flatnonzero(~self._is_known[cache_indices]):
            self._goes_right[cache_indices[i]] = np.packbits(
                self.bins[:, features[i]] > thresholds[i]
            )
        self._is_known[cache_indices] = True
        return self._goes_right.take(cache_indices, axis=0)
