"""Exact Shapley values for batches of claims, using lookup tables indexed by condition outcomes.

A subtree's contribution to a claim's Shapley values depends only on a few boolean tests: whether
the claim satisfies each feature's bounds on the path to the subtree, and which side it takes at
each split inside it. The products in the Shapley formula decompose into two factors, one for the
tests that differ between the subtree's leaves and one for the rest. Each factor is evaluated for
all bit patterns of its own tests, and one matrix product integrates every pair of patterns.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from claimsift.functions.vectors import take_unchecked
from claimsift.operators.trees import TreeEnsemble

# A factor's bit pattern fits in a byte, and a feature's table for both factors fits in CPU cache.
MAX_FACTOR_CONDITIONS = 8
MAX_CONDITIONS = 14

# Maps each feature on a path to (low, high, cover fraction). Values in (low, high] follow the path.
Path = dict[int, tuple[float, float, float]]


class Subtree(NamedTuple):
    """A ``root`` node, the ``path`` leading to it, and the subtree's ``splits``, parents first."""

    root: int
    path: Path
    splits: list[int]


def iter_subtrees(model: TreeEnsemble, max_tests: int) -> Iterator[Subtree]:
    """Partition the trees into subtrees of at most ``max_tests`` tests, or else single leaves."""
    stack = [(root, {}) for root in model.roots.tolist()]
    while stack:
        node, path = stack.pop()
        splits = _collect_splits(model, node)
        repeated_features = path.keys() & model.feature[splits].tolist()
        within_limits = (
            len(path) + len(splits) <= max_tests
            and len(repeated_features) + len(splits) <= MAX_FACTOR_CONDITIONS
        )
        if within_limits or not splits:
            yield Subtree(node, path, splits)
            continue
        feature = int(model.feature[node])
        threshold = float(model.threshold[node])
        low, high, cover_fraction = path.get(feature, (-np.inf, np.inf, 1.0))
        child_bounds = ((low, min(high, threshold)), (max(low, threshold), high))
        for child, bounds in zip(
            model.children[node].tolist(), child_bounds, strict=True
        ):
            path_entry = (
                *bounds,
                cover_fraction * model.cover[child] / model.cover[node],
            )
            stack.append((child, path | {feature: path_entry}))


class BinnedBatch:
    """A batch of claims with each value replaced by its rank among the model's thresholds."""

    def __init__(self, model: TreeEnsemble, columns: np.ndarray) -> None:
        self._size = columns.shape[1]
        self._ranks = []
        self._places = []
        for feature, values in enumerate(columns):
            thresholds = model.threshold[(model.feature == feature) & ~model.is_leaf]
            bin_edges = np.union1d(thresholds, [-np.inf, np.inf])
            self._ranks.append(
                bin_edges.searchsorted(values).astype(
                    np.min_scalar_type(len(bin_edges))
                )
            )
            self._places.append(
                {edge: index for index, edge in enumerate(bin_edges.tolist())}
            )

    def patterns(self, tests: Sequence[tuple[int, float, float]]) -> np.ndarray:
        """Return one byte per claim, with bit n set if test n's feature lies in its (low, high]."""
        pattern = np.zeros(self._size, np.uint8)
        for feature, low, high in reversed(tests):
            low = self._places[feature][low]
            high = self._places[feature][high]
            pattern += pattern
            # Unsigned subtraction wraps ranks <= low to large values, which fail the comparison.
            pattern += (self._ranks[feature] - (low + 1) < max(high - low, 0)).view(
                np.uint8
            )
        return pattern


def accumulate_subtree_shap(
    model: TreeEnsemble, subtree: Subtree, batch: BinnedBatch, totals: np.ndarray
) -> None:
    """Add the Shapley values of a subtree's leaves to ``totals``, a features-by-claims array."""
    path = subtree.path
    split_features = model.feature[subtree.splits].tolist()
    inner = list(dict.fromkeys(split_features))
    outer = [feature for feature in path if feature not in inner]
    inner, outer = inner + outer[MAX_FACTOR_CONDITIONS:], outer[:MAX_FACTOR_CONDITIONS]
    if not inner and not outer:
        return
    num_points = (len(inner) + len(outer) + 1) // 2

    tests = [(feature, *path[feature][:2]) for feature in inner if feature in path]
    thresholds = model.threshold[subtree.splits].tolist()
    tests += [
        (feature, threshold, np.inf)
        for feature, threshold in zip(split_features, thresholds, strict=True)
    ]
    leaf_values, cover_fractions, on_path = _build_leaf_arrays(
        model, subtree, inner, _build_truth_table(len(tests))
    )
    inner_sum, inner_effects = _compute_shap_factors(
        leaf_values[:, None] * _gauss_legendre_quadrature(num_points)[1],
        cover_fractions,
        on_path,
    )
    cover_fractions = np.array([[path[f][2] for f in outer]])
    on_path = _build_truth_table(len(outer))[None]
    outer_sum, outer_effects = _compute_shap_factors(
        np.ones((1, num_points)), cover_fractions, on_path
    )

    pattern = batch.patterns([(f, *path[f][:2]) for f in outer]) * np.uint16(
        2 ** len(tests)
    )
    pattern = (pattern + batch.patterns(tests)).astype(np.intp)
    for feature, effect in zip(inner, inner_effects, strict=True):
        totals[feature] += take_unchecked(outer_sum.T @ effect, pattern)
    for feature, effect in zip(outer, outer_effects, strict=True):
        totals[feature] += take_unchecked(effect.T @ inner_sum, pattern)


def _collect_splits(model: TreeEnsemble, root: int) -> list[int]:
    """Collect a subtree's splits, stopping once their count exceeds ``MAX_FACTOR_CONDITIONS``."""
    splits, stack = [], [root]
    while stack and len(splits) <= MAX_FACTOR_CONDITIONS:
        if not model.is_leaf[node := stack.pop()]:
            splits.append(node)
            stack += model.children[node].tolist()
    return splits


def _build_leaf_arrays(
    model: TreeEnsemble, subtree: Subtree, features: list[int], truth_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each leaf's value and, per feature, its cover fraction and mask of on-path patterns."""
    cover_fractions = np.ones(len(features))
    on_path = np.ones((len(features), truth_table.shape[1]))
    truth_table = iter(truth_table)
    for index, feature in enumerate(features):
        if feature in subtree.path:
            cover_fractions[index], on_path[index] = subtree.path[feature][2], next(
                truth_table
            )
    frontier = {subtree.root: (cover_fractions, on_path)}
    for node, goes_right in zip(subtree.splits, truth_table, strict=True):
        parent_state = frontier.pop(node)
        index = features.index(model.feature[node])
        for child, child_mask in zip(
            model.children[node].tolist(), (1 - goes_right, goes_right), strict=True
        ):
            frontier[child] = cover_fractions, on_path = (
                parent_state[0].copy(),
                parent_state[1].copy(),
            )
            cover_fractions[index] *= model.cover[child] / model.cover[node]
            on_path[index] *= child_mask
    return model.value[list(frontier)], *map(
        np.array, zip(*frontier.values(), strict=True)
    )


def _compute_shap_factors(
    weighted_values: np.ndarray, cover_fractions: np.ndarray, on_path: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected value and each feature's marginal effect, by quadrature point and pattern.

    If each feature is in the coalition with probability t, it routes a claim toward a leaf with
    probability ``cover_fractions * (1 - t)``, plus t if the claim is ``on_path``.
    ``weighted_values`` is indexed by leaf and quadrature point.
    """
    t = _gauss_legendre_quadrature(weighted_values.shape[1])[0][:, None]
    cover_fractions = cover_fractions[:, None, :]
    off_path_prob = cover_fractions * (1 - t)
    on_path_prob = off_path_prob + t
    expected = np.exp(np.log(on_path_prob / off_path_prob) @ on_path)
    expected *= (weighted_values * off_path_prob.prod(axis=2))[:, :, None]
    total = expected.sum(axis=0)
    on_path_gain = (1 - cover_fractions) / on_path_prob + 1 / (1 - t)
    gains = np.einsum("lqf,lfp,lqp->fqp", on_path_gain, on_path, expected)
    return total, gains - total / (1 - t)


@cache
def _gauss_legendre_quadrature(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gauss-Legendre quadrature points and weights on [0, 1]."""
    points, weights = np.polynomial.legendre.leggauss(count)
    return (points + 1) / 2, weights / 2


@cache
def _build_truth_table(tests: int) -> np.ndarray:
    """Return a tests-by-patterns matrix of test outcomes, each 0 or 1."""
    return (np.arange(2**tests) >> np.arange(tests)[:, None] & 1).astype(float)
