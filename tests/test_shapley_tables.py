"""Compare Shapley values from pattern lookup tables with a reference implementation."""

from dataclasses import replace
from math import comb

import numpy as np
import pytest

from claimsift.operators import attribution
from claimsift.operators.classifiers import BoostedClassifier
from claimsift.operators.tree_shapes import TreeStructure, Tree
from claimsift.operators.trees import TreeEnsemble
from tests.support.rows import create_df_from_columns

NUM_FEATURES = 18


def build_model(splits: dict[int, tuple[int, int]]) -> TreeEnsemble:
    rng = np.random.default_rng(0)
    structure = TreeStructure.of(splits)
    cover = np.ones(len(structure.cut))
    for node, (left, right) in enumerate(structure.children):
        if left != right:
            cover[[left, right]] = cover[node] * rng.dirichlet([1, 1])
    tree = Tree(structure, rng.normal(size=len(cover)), cover)
    model = BoostedClassifier.of(
        [tree], np.tile(np.arange(4.0), (NUM_FEATURES, 1))
    ).ensemble
    return replace(model, features=tuple(f"f{n}" for n in range(NUM_FEATURES)))


def build_dense_tree_model() -> TreeEnsemble:
    rng = np.random.default_rng(1)
    return build_model(
        {n: tuple(rng.integers(0, [NUM_FEATURES, 3])) for n in range(1, 100)}
    )


def compute_reference_shapley_values(
    model: TreeEnsemble, feature_vector: np.ndarray
) -> np.ndarray:
    """Compute Shapley values per leaf, summing coalitions by size as polynomial coefficients."""
    shap_values = np.zeros(NUM_FEATURES)
    stack = [(0, {})]
    while stack:
        node, path = stack.pop()
        if model.is_leaf[node]:
            weights = [
                1 / len(path) / comb(len(path) - 1, size) for size in range(len(path))
            ]
            for feature, (cover_fraction, on_path) in path.items():
                coefficients = np.ones(1)
                for other_feature in path.keys() - {feature}:
                    coefficients = np.convolve(coefficients, path[other_feature])
                shap_values[feature] += (
                    model.value[node]
                    * (on_path - cover_fraction)
                    * (coefficients @ weights)
                )
            continue
        feature = model.feature[node]
        for side, child in enumerate(model.children[node]):
            on_path = side == (feature_vector[feature] > model.threshold[node])
            edge_factors = np.array([model.cover[child] / model.cover[node], on_path])
            stack.append((child, path | {feature: path.get(feature, 1) * edge_factors}))
    return shap_values


@pytest.mark.parametrize("claims", [4, 40_000])
def test_shapley_values_match_reference_across_path_lengths_and_batch_sizes(claims):
    matrix = (
        np.random.default_rng(2).integers(0, 4, (claims, NUM_FEATURES)).astype(float)
    )
    matrix[0] = 3
    chain_model = build_model(
        {
            2 ** (n + 1) - 1: (n % NUM_FEATURES, n // NUM_FEATURES)
            for n in range(NUM_FEATURES + 2)
        }
    )
    for model in (build_dense_tree_model(), chain_model):
        expected = [
            compute_reference_shapley_values(model, feature_vector)
            for feature_vector in matrix[:4]
        ]
        actual = attribution.shapley_values(model, matrix)[:4]
        np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)


def test_short_path_leaves_skip_per_claim_evaluation(monkeypatch):
    calls = []
    monkeypatch.setattr(
        attribution, "_add_shapley_values", lambda *args: calls.append(args)
    )
    assert attribution.shapley_values(
        build_dense_tree_model(), np.zeros((1000, NUM_FEATURES))
    ).any()
    assert not calls


def test_attributions_stay_aligned_with_claim_ids_when_batches_are_combined(spark):
    model = build_dense_tree_model()
    num_claims = attribution.CLAIMS_PER_BATCH + 10_007
    matrix = (
        np.random.default_rng(3)
        .integers(0, 4, (num_claims, NUM_FEATURES))
        .astype(float)
    )
    columns = dict(zip(model.features, matrix.T, strict=True))
    features_df = create_df_from_columns(
        spark, claim_id=np.arange(num_claims), **columns
    ).coalesce(1)
    attributions_df = (
        attribution.Explainer.of_trees(model)
        .attribute(features_df)
        .select("claim_id", "attribution")
    )
    actual = np.stack(
        attributions_df.toArrow().sort_by("claim_id")["attribution"].to_numpy()
    )
    np.testing.assert_allclose(
        actual, attribution.shapley_values(model, matrix), atol=1e-12
    )
