"""Compare bitmap-based tree traversal with row-by-row traversal."""

import numpy as np
import pytest

from claimsift.operators import tree_shapes
from claimsift.operators.row_bits import SplitBitmapIndex
from claimsift.operators.tree_shapes import (
    TreeStructure,
    TreeConstraints,
    find_tree_structure,
)

SPLIT_NODES = {
    "no split": [],
    "shallow": range(1, 20),
    "wide": range(1, 1500),
    "deep": [2**depth - 1 for depth in range(1, 22)],
}


@pytest.mark.parametrize("kind", SPLIT_NODES)
def test_bitmap_leaf_assignment_matches_row_by_row_traversal(kind):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, [32, 32, 32, 2, 1], (3001, 5)).astype(np.uint8)
    upper_bounds = [3, 3] if kind == "deep" else [5, 32]
    structure = TreeStructure.of(
        {n: tuple(rng.integers(0, upper_bounds)) for n in SPLIT_NODES[kind]}
    )
    bitmap_index = SplitBitmapIndex(bins)
    row_indices = np.arange(0, len(bins), 3)
    np.testing.assert_array_equal(
        bitmap_index.leaves_in(structure), structure.leaves_of(bins)
    )
    np.testing.assert_array_equal(
        bitmap_index.leaves_in(structure, row_indices),
        structure.leaves_of(bins)[row_indices],
    )


def test_split_search_skips_siblings_too_small_to_split(monkeypatch):
    def best_cuts_spy(histograms, constraints):
        searched_node_counts.append(histograms.shape[1])
        return original_best_cuts(histograms, constraints)

    searched_node_counts = []
    original_best_cuts = tree_shapes._best_cuts
    monkeypatch.setattr(tree_shapes, "_best_cuts", best_cuts_spy)
    bins = np.arange(30, dtype=np.uint8)[:, None]
    row_stats = np.array([np.repeat([-1.0, 1.0], 15), *np.ones((3, 30))])
    structure = find_tree_structure(
        bins, np.array([0]), row_stats, TreeConstraints(5, None, 10, 0, 0, 0, 1)
    )
    assert (structure.cut[0], structure.depth, searched_node_counts) == (14, 1, [1])
