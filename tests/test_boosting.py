"""Test the boosting learner against exhaustive split search and sequential boosting."""

import weakref

import numpy as np
import pytest

from claimsift.operators import boosting, tree_shapes
from claimsift.operators.cross_validation import Fold
from claimsift.operators.learners import BoostConfig, fit_all
from claimsift.operators.training_set import TrainingSet
from claimsift.operators.tree_shapes import (
    TreeStructure,
    TreeConstraints,
    find_tree_structure,
    settle_tree,
)
from claimsift.operators.trees import TreeEnsemble
from tests.support.rows import create_df_from_columns

TREE_LIMITS = TreeConstraints(5, None, 7, 0.5, 0.3, l1_penalty=0.2, l2_penalty=1.0)
NO_SUBSAMPLING_SETTING = BoostConfig(
    rounds=25, max_depth=3, learning_rate=0.2, row_share=1.0, denial_weight=2
)


@pytest.fixture(scope="module")
def examples() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    matrix = np.column_stack([rng.normal(size=(4000, 4)), rng.integers(0, 2, 4000)])
    log_odds = 2 * matrix[:, 0] * matrix[:, 4] + np.abs(matrix[:, 1]) - 2
    return matrix, (rng.logistic(size=4000) < log_odds).astype(np.int32)


@pytest.fixture(scope="module")
def train(spark, examples) -> TrainingSet:
    return TrainingSet.of(
        create_df_from_columns(
            spark, features=examples[0].tolist(), is_denied=examples[1]
        )
    )


def get_leaf_ids_by_tree(model: TreeEnsemble, matrix: np.ndarray) -> list[np.ndarray]:
    node_ids = np.tile(model.roots[:, None], len(matrix))
    while not model.is_leaf[node_ids].all():
        goes_right = (
            matrix[np.arange(len(matrix)), model.feature[node_ids]]
            > model.threshold[node_ids]
        )
        node_ids = model.children[node_ids, goes_right.astype(int)]
    return list(node_ids)


def compute_model_and_reference_margins(
    model: TreeEnsemble, matrix: np.ndarray, labels: np.ndarray
):
    """Return the model's log-odds and those from sequential Newton steps on the same splits."""
    weights = 1.0 + labels
    margin = np.full(len(labels), np.log(2 * labels.sum() / (1 - labels).sum()))
    for leaf_ids in get_leaf_ids_by_tree(model, matrix):
        probability = 1 / (1 + np.exp(-margin))
        gradient = np.bincount(leaf_ids, weights * (probability - labels))
        hessian = np.bincount(leaf_ids, weights * probability * (1 - probability))
        margin -= (
            NO_SUBSAMPLING_SETTING.learning_rate * (gradient / (hessian + 1))[leaf_ids]
        )
    return (
        sum(model.value[leaf_ids] for leaf_ids in get_leaf_ids_by_tree(model, matrix)),
        margin,
    )


@pytest.mark.parametrize("max_leaves", [None, 6])
@pytest.mark.parametrize("nodes_at_once", [2, 128])
def test_histogram_split_search_matches_exhaustive_search(
    monkeypatch, max_leaves, nodes_at_once
):
    monkeypatch.setattr(tree_shapes, "_NODES_AT_ONCE", nodes_at_once)
    rng = np.random.default_rng(1)
    constraints = TREE_LIMITS._replace(max_leaves=max_leaves)
    bins = rng.integers(0, [2, 9, 30, 1, 5], (500, 5)).astype(np.uint8)
    row_stats = np.array(
        [rng.normal(size=500), rng.random(500) / 4, *np.ones((2, 500))]
    )

    def score_node(rows: np.ndarray) -> float:
        gradient, hessian, count, _ = row_stats[:, rows].sum(axis=1)
        is_valid = count >= 7 and hessian >= 0.5
        return max(abs(gradient) - 0.2, 0) ** 2 / (hessian + 1) if is_valid else -np.inf

    def find_best_split(rows: np.ndarray, depth: int) -> tuple:
        candidate_masks = [
            bins[rows, feature] <= threshold
            for feature in (0, 2, 3, 4)
            for threshold in range(30)
        ]
        left_mask = max(
            candidate_masks,
            key=lambda mask: score_node(rows[mask]) + score_node(rows[~mask]),
        )
        gain = (
            score_node(rows[left_mask])
            + score_node(rows[~left_mask])
            - score_node(rows)
        )
        return gain if depth < 5 else -np.inf, depth, rows.tolist(), left_mask

    leaves = [find_best_split(np.arange(500), 0)]
    while max(leaves)[0] > 0.3 and len(leaves) != max_leaves:
        *leaves, (_, depth, rows, left_mask) = sorted(leaves)
        leaves += [
            find_best_split(np.array(rows)[mask], depth + 1)
            for mask in (left_mask, ~left_mask)
        ]

    leaf_ids = find_tree_structure(
        bins, np.array([4, 0, 2, 3]), row_stats, constraints
    ).leaves_of(bins)
    rows_per_leaf = [
        np.flatnonzero(leaf_ids == leaf_id).tolist() for leaf_id in np.unique(leaf_ids)
    ]
    assert sorted(rows_per_leaf) == sorted(leaf[2] for leaf in leaves)
    assert len(rows_per_leaf) >= 6


def test_split_search_skips_branches_excluded_by_max_leaves(monkeypatch):
    def spy_best_cuts(histograms, constraints):
        searched_node_counts.append(histograms.shape[1])
        return original_best_cuts(histograms, constraints)

    searched_node_counts = []
    original_best_cuts = tree_shapes._best_cuts
    rng = np.random.default_rng(2)
    monkeypatch.setattr(tree_shapes, "_best_cuts", spy_best_cuts)
    bins = rng.integers(0, 4, (5000, 8)).astype(np.uint8)
    row_stats = np.array([rng.normal(size=5000), *np.ones((3, 5000))])
    structure = find_tree_structure(
        bins, np.arange(8), row_stats, TREE_LIMITS._replace(max_depth=12, max_leaves=5)
    )
    assert len(np.unique(structure.leaves_of(bins))) == 5
    assert max(searched_node_counts) <= 2 * 4


def test_prunes_leaves_below_minimum_size_on_full_data():
    structure = TreeStructure.of({1: (0, 0), 3: (1, 4), 7: (2, 9)})
    node_stats = np.zeros((4, 7))
    node_stats.T[[1, 3, 5, 6]] = [
        (5, 1, 6, 6),
        (-9.2, 2, 50, 50),
        (4, 2, 40, 40),
        (4.2, 1, 2, 2),
    ]
    tree = settle_tree(structure, node_stats, TREE_LIMITS, rate=0.5)
    assert (tree.shape.feature[0], tree.shape.cut[0], tree.cover.tolist()) == (
        1,
        4,
        [92, 50, 42],
    )
    assert tree.value[1:] == pytest.approx([1.5, -1.0])


def test_one_round_per_step_matches_sequential_boosting(train, examples, monkeypatch):
    monkeypatch.setattr(boosting, "ROUNDS_PER_STEP", 1)
    model = (
        NO_SUBSAMPLING_SETTING.with_values({"rounds": 6}).fit(train, seed=1).ensemble
    )
    np.testing.assert_allclose(
        *compute_model_and_reference_margins(model, *examples), atol=1e-6
    )


def test_multiple_rounds_per_step_approximate_sequential_boosting(train, examples):
    model_margins, reference_margins = compute_model_and_reference_margins(
        NO_SUBSAMPLING_SETTING.fit(train, seed=1).ensemble, *examples
    )
    assert (
        np.abs(model_margins - reference_margins).mean()
        < 0.01 * reference_margins.std()
    )


def test_constraints_hold_on_full_data_and_batched_fit_matches_single_fit(
    train, examples
):
    deep_config = NO_SUBSAMPLING_SETTING.with_values(
        {"max_depth": 20, "min_leaf_rows": 40}
    )
    capped_model, uncapped_model = (
        c.ensemble
        for c in fit_all(
            [deep_config.with_values({"max_leaves": 9}), deep_config], train, 1
        )
    )
    assert (
        max(
            len(set(leaf_ids))
            for leaf_ids in get_leaf_ids_by_tree(capped_model, examples[0])
        )
        == 9
    )
    leaf_sizes = np.unique(
        get_leaf_ids_by_tree(uncapped_model, examples[0]), return_counts=True
    )[1]
    assert leaf_sizes.min() == 40 and np.median(leaf_sizes) < 80
    np.testing.assert_array_equal(
        deep_config.fit(train, 1).ensemble.value, uncapped_model.value
    )


def test_bin_edges_match_full_data_quantiles(train, examples):
    params = NO_SUBSAMPLING_SETTING.with_values({"rounds": 1}).recipe(
        train.class_ratio, 1
    )
    _, bin_edges = boosting.fit_boosted_trees(train, [params])
    quantile_levels = np.arange(1, boosting.MAX_BINS) / boosting.MAX_BINS
    quantiles = np.quantile(examples[0][:, :4], quantile_levels, axis=0, method="lower")
    np.testing.assert_array_equal(bin_edges[:4, :-1], quantiles.T)
    assert bin_edges[4, :3].tolist() == [0, 1, np.inf]


def test_fits_on_two_rows(spark):
    train_df = create_df_from_columns(spark, features=[[0.0], [1.0]], is_denied=[0, 1])
    scored_df = NO_SUBSAMPLING_SETTING.fit(TrainingSet.of(train_df), seed=1).score(
        train_df
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [2 / 3] * 2, abs=0.05
    )


def test_fold_scores_match_full_models_without_retaining_all_trees(
    spark, train, monkeypatch
):
    monkeypatch.setattr(boosting, "ROUNDS_PER_STEP", 2)
    monkeypatch.setattr(boosting, "STEPS_PER_CHECKPOINT", 2)
    configs = [
        NO_SUBSAMPLING_SETTING.with_values({"rounds": rounds}) for rounds in (11, 3)
    ]
    holdout_df = create_df_from_columns(
        spark,
        claim_id=[f"C{n}" for n in range(50)],
        is_denied=[0, 1] * 25,
        features=np.random.default_rng(2).normal(size=(50, 5)).tolist(),
    )
    expected = {
        (candidate_index, row.claim_id, row.is_denied, row.score)
        for candidate_index, model in enumerate(fit_all(configs, train, 1))
        for row in model.score(holdout_df).collect()
    }
    tree_refs, live_tree_counts = [], []

    def spy_settle_tree(*args):
        tree = settle_tree(*args)
        tree_refs.append(weakref.ref(tree.value))
        live_tree_counts.append(sum(ref() is not None for ref in tree_refs))
        return tree

    monkeypatch.setattr(boosting, "settle_tree", spy_settle_tree)
    scores_df = Fold(0, train, holdout_df).score(configs, 1)
    actual = scores_df.select("candidate", "claim_id", "is_denied", "score").collect()
    assert sorted(actual) == sorted(expected)
    assert (
        len(tree_refs) == 14
        and max(live_tree_counts) <= 2 * len(configs) * boosting.ROUNDS_PER_STEP
    )
