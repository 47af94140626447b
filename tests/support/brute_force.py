"""Brute-force reference implementations of the library's distributed computations."""

import math
from itertools import combinations

import numpy as np
import pandas as pd


def roc_auc(scored_df: pd.DataFrame, score_col: str = "score") -> float:
    denied_scores, accepted_scores = (
        scored_df[score_col][scored_df.is_denied == label].to_numpy()
        for label in (1, 0)
    )
    return float((np.sign(denied_scores[:, None] - accepted_scores).mean() + 1) / 2)


def recall_at_top_quartile(scored_df: pd.DataFrame) -> float:
    ranked_df = scored_df.sort_values(["score", "claim_id"], ascending=[False, True])
    return (
        ranked_df.is_denied[: math.ceil(len(scored_df) / 4)].sum()
        / scored_df.is_denied.sum()
    )


def find_nearest_neighbors(
    vectors: dict[str, np.ndarray], k: int = 5
) -> dict[str, list[tuple[float, str]]]:
    """Return each ID's ``k`` nearest neighbors and their distances by comparing all pairs."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    neighbors = {}
    for query_id, vector in vectors.items():
        distances = zip(
            np.linalg.norm(matrix - vector, axis=1).tolist(), ids, strict=True
        )
        neighbors[query_id] = sorted(pair for pair in distances if pair[1] != query_id)[
            :k
        ]
    return neighbors


def compute_expected_tree_output(
    nodes: dict[int, dict], node_id: int, known_features: dict[str, float]
) -> float:
    """Return a subtree's output, taking the cover-weighted average at splits on unknown features."""
    node = nodes[node_id]
    if node["is_leaf"]:
        return node["node_value"]
    if node["feature"] in known_features:
        child_key = (
            "left_id"
            if known_features[node["feature"]] <= node["threshold"]
            else "right_id"
        )
        return compute_expected_tree_output(nodes, node[child_key], known_features)
    children = (node["left_id"], node["right_id"])
    return (
        sum(
            nodes[c]["cover"] * compute_expected_tree_output(nodes, c, known_features)
            for c in children
        )
        / node["cover"]
    )


def compute_shapley_values(
    nodes: dict[int, dict], feature_values: dict[str, float]
) -> dict[str, float]:
    """Compute Shapley values for the summed tree outputs by enumerating each tree's feature subsets."""
    shapley_values = dict.fromkeys(
        (n["feature"] for n in nodes.values() if not n["is_leaf"]), 0.0
    )
    for root_id in {node["tree_id"] for node in nodes.values()}:
        tree_features = {
            n["feature"]
            for n in nodes.values()
            if n["tree_id"] == root_id and not n["is_leaf"]
        }
        coalition_values = {
            frozenset(coalition): compute_expected_tree_output(
                nodes, root_id, {name: feature_values[name] for name in coalition}
            )
            for size in range(len(tree_features) + 1)
            for coalition in combinations(tree_features, size)
        }
        for coalition, coalition_value in coalition_values.items():
            for feature in tree_features - coalition:
                inverse_weight = len(tree_features) * math.comb(
                    len(tree_features) - 1, len(coalition)
                )
                shapley_values[feature] += (
                    coalition_values[coalition | {feature}] - coalition_value
                ) / inverse_weight
    return shapley_values


def logistic_objective(
    features: np.ndarray, labels: np.ndarray, params: np.ndarray
) -> float:
    """Return the class-balanced log loss plus an L2 penalty of half the squared coefficients.

    ``params[0]`` is the intercept and is not penalized.
    """
    margin = params[0] + features @ params[1:]
    losses = np.logaddexp(0, margin) - labels * margin
    return float(
        _compute_balanced_weights(labels) @ losses + params[1:] @ params[1:] / 2
    )


def minimize_logistic_objective(features: np.ndarray, labels: np.ndarray) -> float:
    """Return the minimum of ``logistic_objective``, using Newton's method with step halving."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    weights = _compute_balanced_weights(labels)
    penalty_mask, params = np.arange(design_matrix.shape[1]) > 0, np.zeros(
        design_matrix.shape[1]
    )
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ params))
        gradient = (
            design_matrix.T @ (weights * (probabilities - labels))
            + penalty_mask * params
        )
        hessian = (
            design_matrix.T * (weights * probabilities * (1 - probabilities))
        ) @ design_matrix + np.diag(penalty_mask)
        scale = np.sqrt(np.diag(hessian))
        step = (
            np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        if gradient @ step < 1e-6:
            break
        candidates = [params - step / 2**halvings for halvings in range(20)]
        params = min(
            [params, *candidates],
            key=lambda candidate: logistic_objective(features, labels, candidate),
        )
    return logistic_objective(features, labels, params)


def _compute_balanced_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])
