"""Histogram-based split finding, pruning and leaf values for a single gradient-boosted tree.

Statistics are arrays whose first axis holds the gradient, Hessian (curvature), row count and weight.
"""

import heapq
from typing import NamedTuple, Self

import numpy as np

from claimsift.functions.vectors import take_unchecked

GRADIENT, CURVATURE, ROWS, WEIGHT = range(4)

# Maximum Newton step in log-odds, before applying the learning rate.
_MAX_STEP = 4.0
# Nodes are searched in batches to bound histogram memory at any depth.
_NODES_AT_ONCE = 128
# Histograms are built, and splits scored, in tiles that fit the CPU cache.
_CELLS_PER_TILE = 16_384
_EPSILON = 1e-9
# A node's recomputed statistics differ from those derived from its parent by far less than this.
_RECOUNT_MARGIN = 1e-4


class TreeConstraints(NamedTuple):
    max_depth: int
    max_leaves: int | None
    min_rows: float
    min_curvature: float
    min_gain: float
    l1_penalty: float
    l2_penalty: float

    def for_share(self, fraction: float) -> Self:
        """Scale the constraints for statistics computed on a random fraction of the rows."""
        return TreeConstraints(
            self.max_depth, self.max_leaves, *(fraction * limit for limit in self[2:])
        )

    def allows_leaf(self, stats: np.ndarray) -> np.ndarray:
        return (stats[ROWS] >= self.min_rows) & (stats[CURVATURE] >= self.min_curvature)

    def newton_step(self, stats: np.ndarray) -> np.ndarray:
        magnitude = np.minimum(self._pull(stats) / self._stiffness(stats), _MAX_STEP)
        return np.copysign(magnitude, -stats[GRADIENT])

    def worth(self, stats: np.ndarray) -> np.ndarray:
        """Return the leaf score: twice the loss reduction at the leaf's optimal value."""
        return self._pull(stats) ** 2 / self._stiffness(stats)

    def _pull(self, stats: np.ndarray) -> np.ndarray:
        excess = abs(stats[GRADIENT]) - self.l1_penalty
        return excess * (excess > 0)

    def _stiffness(self, stats: np.ndarray) -> np.ndarray:
        return abs(stats[CURVATURE]) + (self.l2_penalty + _EPSILON)


class TreeStructure(NamedTuple):
    """A tree stored root first. A row goes left if its bin for ``feature`` is at most ``cut``.

    A leaf's child pointers refer to the leaf itself.
    """

    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    depth: int

    @classmethod
    def of(cls, splits: dict[int, tuple[int, int]]) -> Self:
        """Build a tree from each split node's feature and cut; node n has children 2n and 2n + 1."""
        node_ids = np.array(_list_node_numbers(splits))
        feature, cut = np.array([splits.get(n, (0, -1)) for n in node_ids.tolist()]).T
        child_idx = np.searchsorted(node_ids, 2 * node_ids)[:, None] + [0, 1]
        children = np.where(
            cut[:, None] < 0, np.arange(len(node_ids))[:, None], child_idx
        )
        depth = int(node_ids[-1]).bit_length() - 1
        return cls(feature.copy(), cut.astype(np.uint8), children, depth)

    def leaves_of(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf index. ``bins`` is copied unless it is column-major."""
        flat_bins = bins.ravel("F")
        rows = np.arange(len(bins))
        # Track twice each row's node index, so adding the branch (0 or 1) indexes the child array.
        column_start = (self.feature * len(bins)).repeat(2)
        cut = self.cut.repeat(2)
        children = 2 * self.children.ravel()
        cursor = take_unchecked(children, bins[:, self.feature[0]] > self.cut[0])
        for _ in range(1, self.depth):
            offsets = take_unchecked(column_start, cursor)
            offsets += rows
            cursor += take_unchecked(flat_bins, offsets) > take_unchecked(cut, cursor)
            cursor = take_unchecked(children, cursor)
        return cursor >> 1


class Tree(NamedTuple):
    shape: TreeStructure
    value: np.ndarray
    cover: np.ndarray


def find_tree_structure(
    bins: np.ndarray,
    features: np.ndarray,
    row_stats: np.ndarray,
    limits: TreeConstraints,
) -> TreeStructure:
    """Grow a tree greedily, level by level, on the given ``features`` from per-row statistics.

    Uses histogram subtraction: only the smaller child's histogram is built, and the larger child's
    is derived from the parent's. Skips rows with zero statistics, branches already ruled out by the
    leaf limit, and siblings that are both too small to split.
    """
    rows = np.flatnonzero(row_stats[ROWS] > 0)
    # Pack the gradient and Hessian into a complex number to sum both in one pass.
    grad_hess = np.empty(len(rows), complex)
    grad_hess.real, grad_hess.imag = take_unchecked(
        row_stats[GRADIENT], rows
    ), take_unchecked(row_stats[CURVATURE], rows)
    feature_bins = bins.T.take(features, axis=0)
    num_bins = (feature_bins * (row_stats[ROWS] > 0)).max(axis=1, initial=0).astype(
        np.intp
    ) + 1
    first_column = np.cumsum(num_bins) - num_bins
    column_feature = np.repeat(np.arange(len(features)), num_bins)
    offsets = first_column.astype(np.min_scalar_type(len(column_feature)))
    columns = np.ascontiguousarray(feature_bins.T).take(rows, axis=0) + offsets

    def build_cumulative_histograms(
        rows: np.ndarray, node_idx: np.ndarray, out: np.ndarray
    ) -> None:
        num_nodes = out.shape[1]
        tile_size = max(_CELLS_PER_TILE // len(features), 1)
        node_start = (node_idx * len(column_feature)).astype(
            np.min_scalar_type(num_nodes * len(column_feature))
        )
        sums = np.zeros(out.shape[1:], complex)
        counts = np.zeros(out.shape[1:], np.intp)
        row_grad_hess = take_unchecked(grad_hess, rows)
        totals = np.zeros(num_nodes, complex)
        for start in range(0, len(rows), tile_size):
            tile = slice(start, start + tile_size)
            hist_idx = columns.take(rows[tile], axis=0) + node_start[tile, None]
            hist_idx = hist_idx.astype(np.intp).ravel()
            np.add.at(sums.ravel(), hist_idx, row_grad_hess[tile].repeat(len(features)))
            if counts.size <= len(hist_idx):
                counts += np.bincount(hist_idx, minlength=counts.size).reshape(
                    counts.shape
                )
            else:
                np.add.at(counts.ravel(), hist_idx, 1)
        # Each feature's bins sum to the node total, so subtracting it resets the cumulative sum.
        np.add.at(totals, node_idx, row_grad_hess)
        sums[:, first_column[1:]] -= totals[:, None]
        counts[:, first_column[1:]] -= np.bincount(node_idx, minlength=num_nodes)[
            :, None
        ]
        sums = sums.cumsum(axis=1)
        out[GRADIENT], out[CURVATURE], out[ROWS] = (
            sums.real,
            sums.imag,
            counts.cumsum(axis=1),
        )

    rows, node_idx = np.arange(len(rows)), np.zeros(len(rows), np.intp)
    root_hist = np.empty((WEIGHT, 1, len(column_feature)))
    build_cumulative_histograms(rows, node_idx, root_hist)
    pending = [(np.array([1]), rows, node_idx, root_hist)]
    splits, gains = {}, {}
    while pending:
        node_ids, rows, node_idx, left = pending.pop()
        column, gain = _best_cuts(left, limits)
        to_split = np.flatnonzero(gain > limits.min_gain + _EPSILON)
        best_splits = np.column_stack(
            [
                features[column_feature[column]],
                column - first_column[column_feature[column]],
            ]
        )
        splits |= zip(node_ids[to_split].tolist(), best_splits[to_split].tolist())
        gains |= zip(node_ids[to_split].tolist(), gain[to_split].tolist())
        if node_ids[0] >= 2 ** (limits.max_depth - 1):
            continue
        if limits.max_leaves is not None:
            # Later splits can displace selected ones but never restore one that was rejected.
            selected = _select_splits_best_first(gains, limits.max_leaves)
            to_split = to_split[np.isin(node_ids[to_split], selected)]
        left_stats = left[:, to_split, column[to_split]]
        child_stats = np.stack([left_stats, left[:, to_split, -1] - left_stats], axis=1)
        to_split = to_split[
            limits.allows_leaf(child_stats / 2 + _RECOUNT_MARGIN).any(axis=0)
        ]

        for start in range(0, len(to_split), _NODES_AT_ONCE):
            batch = to_split[start : start + _NODES_AT_ONCE]
            batch_idx = np.full(len(node_ids), -1)
            batch_idx[batch] = np.arange(len(batch))
            parent = take_unchecked(batch_idx, node_idx)
            batch_rows = rows.compress(parent >= 0)
            parent = parent.compress(parent >= 0)
            row_columns = take_unchecked(
                columns,
                batch_rows * len(features)
                + take_unchecked(column_feature[column[batch]], parent),
            )
            goes_right = row_columns > take_unchecked(column[batch], parent)
            right_is_smaller = (
                2 * left[ROWS, batch, column[batch]] > left[ROWS, batch, -1]
            )
            in_smaller = goes_right == take_unchecked(right_is_smaller, parent)
            smaller_assignments = batch_rows.compress(in_smaller), parent.compress(
                in_smaller
            )
            child_hists = np.empty((WEIGHT, 2 * len(batch), len(column_feature)))
            smaller_hist, larger_hist = np.split(child_hists, 2, axis=1)
            build_cumulative_histograms(*smaller_assignments, smaller_hist)
            np.subtract(left.take(batch, axis=1), smaller_hist, out=larger_hist)
            child_ids = (
                2 * node_ids[batch] + [right_is_smaller, ~right_is_smaller]
            ).ravel()
            pending.append(
                (child_ids, batch_rows, parent + len(batch) * ~in_smaller, child_hists)
            )
    return TreeStructure.of(
        {
            node_id: splits[node_id]
            for node_id in _select_splits_best_first(gains, limits.max_leaves)
        }
    )


def settle_tree(
    structure: TreeStructure,
    leaf_stats: np.ndarray,
    limits: TreeConstraints,
    rate: float,
) -> Tree:
    """Prune a tree to the constraints using statistics over all rows, and compute leaf values.

    Sibling leaves are merged if either is too small or their split's gain is too low. If a leaf is
    too small and its sibling is a subtree, that subtree replaces their parent.
    """
    node_idx = np.arange(len(structure.cut))
    # For each node, the index of the node whose split it uses, or -1 for a leaf.
    split = np.where(structure.children[:, 0] == node_idx, -1, node_idx)
    stats = leaf_stats.copy()
    for level in reversed(_group_nodes_by_depth(structure, split)):
        nodes = level[split[level] >= 0]
        children = structure.children[nodes].T
        child_stats = stats[:, children]
        has_subtree = (split[children] >= 0).any(axis=0)
        stats[:, nodes] = total = child_stats.sum(axis=1)
        is_valid = limits.allows_leaf(child_stats)
        child_score = limits.worth(child_stats).sum(axis=0)
        keep_split = is_valid.all(axis=0) & (
            child_score - limits.worth(total) > limits.min_gain
        )
        split[nodes[~has_subtree & ~keep_split]] = -1
        is_replaced = has_subtree & (is_valid[0] != is_valid[1])
        promoted = np.where(is_valid[0], *children)[is_replaced]
        stats[:, nodes[is_replaced]], split[nodes[is_replaced]] = (
            stats[:, promoted],
            split[promoted],
        )

    levels = _group_nodes_by_depth(structure, split)
    reachable = np.concatenate(levels)
    split = split[reachable]
    stats = stats[:, reachable]
    is_split = split >= 0
    child_idx = 2 * is_split.cumsum()[:, None] + [-1, 0]
    pruned = TreeStructure(
        feature=np.where(is_split, structure.feature[split], 0),
        cut=np.where(is_split, structure.cut[split], np.iinfo(np.uint8).max),
        children=np.where(
            is_split[:, None], child_idx, node_idx[: len(reachable), None]
        ),
        depth=len(levels) - 1,
    )
    return Tree(pruned, rate * limits.newton_step(stats), stats[WEIGHT].copy())


def _group_nodes_by_depth(
    structure: TreeStructure, split: np.ndarray
) -> list[np.ndarray]:
    """Return the nodes at each depth, taking each node's children from its ``split`` node."""
    levels = [np.zeros(1, np.intp)]
    while (split_nodes := split[levels[-1]]).max() >= 0:
        levels.append(structure.children[split_nodes[split_nodes >= 0]].ravel())
    return levels


def _list_node_numbers(splits: dict[int, tuple[int, int]]) -> list[int]:
    return [1, *(2 * node_id + side for node_id in sorted(splits) for side in (0, 1))]


def _best_cuts(
    left: np.ndarray, limits: TreeConstraints
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best histogram column and gain, skipping nodes too small to split."""
    column = np.zeros(left.shape[1], np.intp)
    gain = np.zeros(left.shape[1])
    splittable = np.flatnonzero(limits.allows_leaf(left[:, :, -1] / 2))
    tile_size = max(_CELLS_PER_TILE // (2 * left.shape[2]), 1)
    for start in range(0, len(splittable), tile_size):
        nodes = splittable[start : start + tile_size]
        left_stats = left.take(nodes, axis=1)
        right_stats = left_stats[:, :, -1:] - left_stats
        score = limits.worth(left_stats) + limits.worth(right_stats)
        score *= limits.allows_leaf(left_stats) & limits.allows_leaf(right_stats)
        column[nodes], gain[nodes] = score.argmax(axis=1), score.max(axis=1)
    gain[splittable] -= limits.worth(left[:, splittable, -1])
    return column, gain


def _select_splits_best_first(
    gains: dict[int, float], max_leaves: int | None
) -> list[int]:
    """Repeatedly select the available split with the highest gain, up to ``max_leaves`` leaves."""
    if max_leaves is None or len(gains) < max_leaves:
        return list(gains)
    selected, candidates = [], [(-gains[1], 1)]
    while len(selected) < max_leaves - 1:
        selected.append(heapq.heappop(candidates)[1])
        for child in (2 * selected[-1], 2 * selected[-1] + 1):
            if child in gains:
                heapq.heappush(candidates, (-gains[child], child))
    return selected
