"""Decompose each claim's model output into exact per-feature Shapley values.

Tree models use path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018): a split on an unknown
feature evaluates to the cover-weighted mean of its children. A leaf's contribution is a product
over the features on its path, so its Shapley values are integrals of a polynomial (Owen, 1972),
which Gauss-Legendre quadrature computes exactly. Claims are independent, so no shuffle is needed.

Each task processes claims in large batches, so that claims with the same split outcomes in a
subtree share one evaluation; see ``shapley_tables``. Leaves whose paths are too long for a lookup
table are evaluated per claim.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    signum,
    sort_array,
    struct,
    when,
)

from claimsift.functions.vectors import to_matrix, to_vectors
from claimsift.operators.shapley_tables import (
    MAX_FACTOR_CONDITIONS,
    MAX_CONDITIONS,
    BinnedBatch,
    Subtree,
    accumulate_subtree_shap,
    iter_subtrees,
)
from claimsift.operators.trees import TreeEnsemble, Vote

# Tolerances for treating an attribution as not raising the score, and two attributions as tied.
NEGLIGIBLE_ATTRIBUTION = 1e-9
TIE_TOLERANCE = 1e-12

# Each task buffers Arrow batches until it has at least this many claims.
CLAIMS_PER_BATCH = 50_000

# Leaves and claims are processed in tiles that fit in the CPU cache.
_LEAVES_PER_TILE = 16
_CLAIMS_PER_TILE = 512


@dataclass(frozen=True, eq=False)
class Explainer:
    """A model's ``features``, its expected output, and the column of per-feature ``attributions``.

    ``base_value`` plus a claim's attributions equals the model's output for that claim: a
    probability for forests, and log-odds for boosted and linear models.
    """

    features: tuple[str, ...]
    base_value: float
    attributions: Column

    @classmethod
    def of_trees(cls, model: TreeEnsemble) -> Self:
        @arrow_udf("array<double>")
        def shap_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for buffered in _coalesce_batches(batches):
                values = shapley_values(model, to_matrix(pa.chunked_array(buffered)))
                batch_ends = np.cumsum([len(batch) for batch in buffered])
                yield from map(to_vectors, np.split(values, batch_ends[:-1]))

        return cls(model.features, _compute_base_value(model), shap_udf(model.inputs()))

    @classmethod
    def of_linear(
        cls, coefficients: dict[str, float], intercept: float, means: Sequence[float]
    ) -> Self:
        """Build a linear explainer, where each attribution is ``coefficient * (value - mean)``."""
        terms = list(zip(coefficients.items(), means, strict=True))
        base_value = intercept + sum(weight * mean for (_, weight), mean in terms)
        attributions = array(
            *(weight * (col(name) - mean) for (name, weight), mean in terms)
        )
        return cls(tuple(coefficients), base_value, attributions)

    def attribute(
        self, matrix: DataFrame, keep: Sequence[str] = ("claim_id",)
    ) -> DataFrame:
        """Return ``feature``, ``feature_value`` and ``attribution`` arrays for each matrix row."""
        return matrix.select(
            *keep,
            lit(list(self.features)).cast("array<string>").alias("feature"),
            array(*self.features).cast("array<double>").alias("feature_value"),
            self.attributions.alias("attribution"),
        )


def shapley_values(model: TreeEnsemble, matrix: np.ndarray) -> np.ndarray:
    """Compute the Shapley values of a claims-by-features matrix, in the same shape."""
    columns = np.ascontiguousarray(matrix.T)
    binned = BinnedBatch(model, columns)
    totals = np.zeros(columns.shape)
    # A lookup table is only worthwhile if its patterns do not greatly outnumber the claims.
    max_length = min(
        max(len(matrix).bit_length() + 1, MAX_FACTOR_CONDITIONS),
        2 * MAX_FACTOR_CONDITIONS,
    )
    leaves_by_length = defaultdict(list)
    for subtree in iter_subtrees(model, min(max_length, MAX_CONDITIONS)):
        if (length := len(subtree.path)) <= max_length:
            accumulate_subtree_shap(model, subtree, binned, totals)
            continue
        leaves_by_length[length].append(subtree)
        if len(leaves_by_length[length]) == _LEAVES_PER_TILE:
            _add_shapley_values(
                _build_leaf_tile(model, leaves_by_length.pop(length)), columns, totals
            )
    for leaves in leaves_by_length.values():
        _add_shapley_values(_build_leaf_tile(model, leaves), columns, totals)
    return totals.T / _ensemble_divisor(model)


def explode_attributions(attributed_df: DataFrame) -> DataFrame:
    """Explode the output of ``Explainer.attribute`` to one row per claim and feature."""
    array_cols = ("feature", "feature_value", "attribution")
    other_cols = [name for name in attributed_df.columns if name not in array_cols]
    return attributed_df.select(*other_cols, inline(arrays_zip(*array_cols)))


def top_features(attributions: DataFrame, count: int) -> DataFrame:
    """Rank the top ``count`` features of ``explode_attributions`` by mean absolute attribution."""
    means = attributions.groupBy("feature").agg(avg(F.abs("attribution")).alias("mean"))
    # The collected list has only one entry per model feature.
    sorted_df = means.agg(
        sort_array(collect_list(struct(-col("mean"), "feature", "mean")))
    )
    top_df = sorted_df.select(posexplode(F.slice(sorted_df[0], 1, count)))
    return top_df.selectExpr(
        "col.feature", "col.mean AS mean_abs_attribution", "pos + 1 AS importance_rank"
    )


def top_risk_features(attributed_df: DataFrame, count: int = 3) -> DataFrame:
    """Return the ``count`` features that raise each claim's score most, ranked within its row."""

    def compare_attributions(left: Column, right: Column) -> Column:
        diff = right["attribution"] - left["attribution"]
        by_name = when(left["feature"] < right["feature"], -1).otherwise(1)
        return when(F.abs(diff) > TIE_TOLERANCE, signum(diff).cast("int")).otherwise(
            by_name
        )

    array_cols = ("feature", "feature_value", "attribution")
    other_cols = [name for name in attributed_df.columns if name not in array_cols]
    positive = F.filter(
        arrays_zip(*array_cols), lambda x: x["attribution"] > NEGLIGIBLE_ATTRIBUTION
    )
    top_drivers = F.slice(array_sort(positive, compare_attributions), 1, count)
    ranked_df = attributed_df.select(*other_cols, posexplode(top_drivers))
    return ranked_df.select(*other_cols, (col("pos") + 1).alias("driver_rank"), "col.*")


class _LeafTile(NamedTuple):
    """Leaves whose paths split on the same number of features, as leaves-by-features arrays.

    A claim satisfies a path's condition on a feature if its value is in (low, high]. ``share`` is
    the fraction of the cover that satisfies it.
    """

    value: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def _coalesce_batches(batches: Iterable[pa.Array]) -> Iterator[list[pa.Array]]:
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        if (num_rows := num_rows + len(batch)) >= CLAIMS_PER_BATCH:
            yield buffered
            buffered, num_rows = [], 0
    if num_rows:
        yield buffered


def _ensemble_divisor(model: TreeEnsemble) -> int:
    return len(model.roots) if model.vote is Vote.MEAN_PROBABILITY else 1


def _compute_base_value(model: TreeEnsemble) -> float:
    """Compute the expected output, weighting each leaf value by its fraction of its tree's cover."""
    total = 0.0
    nodes = model.roots
    weights = np.ones(len(model.roots))
    while len(nodes):
        is_leaf = model.is_leaf[nodes]
        total += float(model.value[nodes[is_leaf]] @ weights[is_leaf])
        weight_per_cover = weights[~is_leaf] / model.cover[nodes[~is_leaf]]
        nodes = model.children[nodes[~is_leaf]].ravel()
        weights = weight_per_cover.repeat(2) * model.cover[nodes]
    return total / _ensemble_divisor(model)


def _build_leaf_tile(model: TreeEnsemble, leaves: Sequence[Subtree]) -> _LeafTile:
    conditions = np.array(
        [[(feature, *cond) for feature, cond in leaf.path.items()] for leaf in leaves]
    )
    feature, low, high, share = conditions.transpose(2, 0, 1)
    value = model.value[[leaf.root for leaf in leaves]]
    return _LeafTile(value, feature.astype(np.int64), low, high, share)


def _add_shapley_values(
    tile: _LeafTile, columns: np.ndarray, totals: np.ndarray
) -> None:
    """Add a tile's contributions to ``totals``, which like ``columns`` is features by claims.

    If each feature is known with probability t, a claim passes that feature's condition with
    probability ``share * (1 - t)``, plus t if its value is on the path. The feature's Shapley value
    is the effect of knowing it on the product of those probabilities, integrated over t in [0, 1].
    """
    path_length = tile.feature.shape[1]
    points, weights = np.polynomial.legendre.leggauss((path_length + 1) // 2)
    p_known = (points[:, None] + 1) / 2
    weights = weights[:, None] / 2
    share = tile.share[:, None, :]
    weighted_value = tile.value[:, None, None] * weights
    p_off_path = share * (1 - p_known)
    p_on_path = p_off_path + p_known
    log_all_off = np.log(p_off_path).sum(axis=2, keepdims=True)
    log_ratio = np.log(p_on_path / p_off_path)
    off_path_effect = (
        (weighted_value * (0 - share) / p_off_path).transpose(0, 2, 1).copy()
    )
    on_path_effect = (
        (weighted_value * (1 - share) / p_on_path).transpose(0, 2, 1).copy()
    )
    effect_delta = on_path_effect - off_path_effect
    feature_one_hot = np.eye(len(totals))[:, tile.feature.ravel()]

    for start in range(0, totals.shape[1], _CLAIMS_PER_TILE):
        claim_slice = slice(start, start + _CLAIMS_PER_TILE)
        values = columns[tile.feature, claim_slice]
        on_path = (
            (values > tile.low[..., None]) & (values <= tile.high[..., None])
        ).astype(float)
        p_leaf = np.exp(log_all_off + log_ratio @ on_path)
        effects = off_path_effect @ p_leaf + on_path * (effect_delta @ p_leaf)
        totals[:, claim_slice] += feature_one_hot @ effects.reshape(
            tile.feature.size, -1
        )
