"""Gradient-boosted trees with logistic loss, batching many rounds and models into each Spark job.

Running one job per tree level, as Spark ML does, would take over a hundred thousand jobs for a
hyperparameter search. Here the rows are binned once and stay in their blocks, and each step
advances all models by ``ROUNDS_PER_STEP`` rounds in two jobs:

1. For each model, one block (rotating each step) finds the splits of the next trees from its local
   rows. A block is a random sample of at most a quarter of the rows, and is bounded in size.
2. Every block routes its rows through those trees and sums the gradients per leaf. The global sums
   determine the leaf values, and whether the minimum leaf size and split gain are met.

Within a step, the final leaf values of earlier trees are not yet known, so each block uses local
estimates. Every step restarts from the global model. With a single block, or one round per step,
the leaves match sequential boosting exactly. Only splits and per-leaf sums leave the executors.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import cache, partial
from itertools import islice
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from claimsift.functions.vectors import take_unchecked
from claimsift.operators.row_bits import SplitBitmapIndex
from claimsift.operators.training_set import (
    PartitionBlock,
    TrainingSet,
    to_claim_blocks,
)
from claimsift.operators.tree_shapes import (
    TreeStructure,
    Tree,
    TreeConstraints,
    find_tree_structure,
    settle_tree,
)
from claimsift.sources.scratch import RollingCheckpoint, materialize

ROUNDS_PER_STEP = 20
STEPS_PER_CHECKPOINT = 4
MAX_BINS = 32

# Sums are aggregated in fixed point at this resolution, so they do not depend on block order.
_SUM_RESOLUTION = 2.0**-24
# Gradients are computed in tiles of this many rows to fit in the CPU cache.
_ROWS_PER_TILE = 8192
_SIGN_BIT = np.uint64(1 << 63)
_MARGIN_SCHEMA = (
    "model int, claim_id array<string>, is_denied array<int>, margin array<double>"
)


class BoostParams(NamedTuple):
    """The hyperparameters and seed that, with the training data, determine one boosted model."""

    rounds: int
    learning_rate: float
    row_share: float
    feature_share: float
    denial_weight: float
    limits: TreeConstraints
    seed: int


class _BlockState(NamedTuple):
    """A block of binned rows, its fraction of all rows, and its log-odds margins per model.

    A block with ``claim_ids`` is held out: it is scored but not used for training.
    """

    block: PartitionBlock
    share: float
    margins: dict[int, np.ndarray]
    claim_ids: pa.Array | None = None


def fit_boosted_trees(
    train: TrainingSet, recipes: Sequence[BoostParams]
) -> tuple[list[list[Tree]], np.ndarray]:
    """Fit one model per parameter set, and return each model's trees and the upper bin edges.

    A fitted model does not depend on which other models are fitted alongside it.
    """
    blocks = train.blocks()
    priors = _initial_margins(train, recipes)
    edges = compute_bin_edges(blocks, train.size)
    ensembles: list[list[Tree]] = [[] for _ in recipes]
    for _, new_trees in _run_boosting_steps(
        blocks.map(partial(_init_block_state, edges, train.size, priors)), recipes
    ):
        for n, trees in new_trees.items():
            ensembles[n] += trees

    for n, trees in enumerate(ensembles):
        trees[0] = trees[0]._replace(value=trees[0].value + priors[n])
    return ensembles, edges


def predict_held_out_margins(
    train: TrainingSet, recipes: Sequence[BoostParams], held_out: DataFrame
) -> DataFrame:
    """Return the log-odds ``margin`` of each labelled held-out example under each ``model``.

    The models are those that ``fit_boosted_trees`` fits. Examples are scored incrementally at each
    step, so no complete model is ever held in memory.
    """
    blocks = train.blocks()
    init_state = partial(
        _init_block_state,
        compute_bin_edges(blocks, train.size),
        train.size,
        _initial_margins(train, recipes),
    )
    held_out_state = to_claim_blocks(held_out).map(
        lambda pair: init_state(pair[1])._replace(claim_ids=pair[0])
    )
    last_step = (max(params.rounds for params in recipes) - 1) // ROUNDS_PER_STEP
    with closing(
        _run_boosting_steps(blocks.map(init_state).union(held_out_state), recipes)
    ) as steps:
        state, new_trees = next(islice(steps, last_step, None))
        apply_last_step = partial(_update_margins, state.context.broadcast(new_trees))
        rows = (
            state.filter(lambda s: not _is_training_block(s))
            .map(apply_last_step)
            .flatMap(_margin_rows)
        )
        arrays_df = held_out.sparkSession.createDataFrame(
            rows, _MARGIN_SCHEMA, verifySchema=False
        )
        exploded = inline(arrays_zip("claim_id", "is_denied", "margin"))
        return materialize(arrays_df.select("model", exploded))


def _initial_margins(
    train: TrainingSet, recipes: Sequence[BoostParams]
) -> dict[int, float]:
    return {
        n: math.log(p.denial_weight / train.class_ratio) for n, p in enumerate(recipes)
    }


def _run_boosting_steps(
    state: RDD[_BlockState], recipes: Sequence[BoostParams]
) -> Iterator[tuple[RDD[_BlockState], dict[int, list[Tree]]]]:
    """Yield each step's cached starting state and the trees that the step adds to each model."""
    state.persist(StorageLevel.MEMORY_AND_DISK)
    block_ids = (
        state.filter(_is_training_block)
        .map(lambda progress: progress.block.number)
        .collect()
    )

    new_trees: dict[int, list[Tree]] = {}
    broadcasts: deque[Broadcast] = deque()
    checkpoint = RollingCheckpoint()
    try:
        for step, start in enumerate(
            range(0, max(p.rounds for p in recipes), ROUNDS_PER_STEP)
        ):
            work = {
                n: (params, range(start, min(start + ROUNDS_PER_STEP, params.rounds)))
                for n, params in enumerate(recipes)
                if params.rounds > start
            }
            previous_state = state
            broadcasts.append(state.context.broadcast(new_trees))
            state = state.map(partial(_update_margins, broadcasts[-1]))
            state.persist(StorageLevel.MEMORY_AND_DISK)
            if (step + 1) % STEPS_PER_CHECKPOINT == 0:
                checkpoint.move_to(state)

            block_by_model = {
                n: block_ids[(step + recipes[n].rounds) % len(block_ids)] for n in work
            }
            train_state = state.filter(_is_training_block)
            shapes = dict(
                train_state.flatMap(
                    partial(_propose_tree_shapes, work, block_by_model)
                ).collect()
            )
            previous_state.unpersist()
            # Task retries never need broadcasts from before the last checkpoint.
            if len(broadcasts) > STEPS_PER_CHECKPOINT:
                broadcasts.popleft().destroy()

            shapes_bc = state.context.broadcast(shapes)
            sums = (
                train_state.map(
                    partial(_compute_node_sums, work, shapes_bc)
                ).treeReduce(add)
                * _SUM_RESOLUTION
            )
            shapes_bc.destroy()
            new_trees = _settle(recipes, shapes, sums)
            yield state, new_trees
    finally:
        state.unpersist()
        checkpoint.discard()


def compute_bin_edges(blocks: RDD[PartitionBlock], size: int) -> np.ndarray:
    """Compute each feature's upper bin edges, padded with infinity.

    Low-cardinality features use their distinct values, and the rest use exact quantiles over all
    rows. The quantiles are found by radix selection, one byte per counting pass.
    """
    columns = blocks.map(_count_distinct_keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        smallest_keys = columns.map(
            lambda counts: [keys[:MAX_BINS] for keys, _ in counts]
        ).treeReduce(
            lambda left, right: [
                np.union1d(*pair)[:MAX_BINS] for pair in zip(left, right)
            ]
        )
        ranks = (size - 1) * np.arange(1, MAX_BINS) // MAX_BINS
        quantiles = np.zeros((len(smallest_keys), len(ranks)), np.uint64)
        for shift in range(56, -1, -8):
            counts_below = columns.map(
                partial(_count_below, quantiles, shift)
            ).treeReduce(add)
            next_byte = (counts_below <= ranks[:, None]).sum(axis=2, dtype=np.uint64)
            quantiles = quantiles + (next_byte << shift)
    finally:
        columns.unpersist()

    edges = np.full((len(smallest_keys), MAX_BINS), np.inf)
    for feature_edges, distinct_keys, quantile_keys in zip(
        edges, smallest_keys, quantiles, strict=True
    ):
        keys = (
            distinct_keys if len(distinct_keys) < MAX_BINS else np.unique(quantile_keys)
        )
        feature_edges[: len(keys)] = np.where(
            keys >= _SIGN_BIT, keys ^ _SIGN_BIT, ~keys
        ).view(np.float64)
    return edges


def _count_distinct_keys(block: PartitionBlock) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each feature's distinct values and their row counts.

    The values are sorted ascending and encoded as order-preserving unsigned integer keys.
    """
    key_counts = []
    for column in block.matrix.T:
        bits = np.ascontiguousarray(column).view(np.uint64)
        keys, counts = np.unique(
            np.where(bits > _SIGN_BIT, ~bits, bits | _SIGN_BIT), return_counts=True
        )
        key_counts.append((keys, counts.astype(np.min_scalar_type(counts.max()))))
    return key_counts


def _count_below(
    prefixes: np.ndarray, shift: int, columns: Sequence[tuple]
) -> np.ndarray:
    """Count the rows whose key is below each prefix extended by each nonzero next byte."""
    bounds = prefixes[:, :, None] + (np.arange(1, 256, dtype=np.uint64) << shift)
    counts = np.empty(bounds.shape, np.int64)
    for out, (keys, row_counts), feature_bounds in zip(
        counts, columns, bounds, strict=True
    ):
        out[:] = np.append(0, row_counts.cumsum(dtype=np.int64))[
            np.searchsorted(keys, feature_bounds)
        ]
    return counts


def _init_block_state(
    edges: np.ndarray, size: int, priors: Mapping[int, float], block: PartitionBlock
) -> _BlockState:
    columns = zip(edges, block.matrix.T, strict=True)
    bins = np.array([np.searchsorted(*pair).astype(np.uint8) for pair in columns]).T
    margins = {n: np.full(len(bins), prior) for n, prior in priors.items()}
    return _BlockState(block._replace(matrix=bins), len(bins) / size, margins)


def _is_training_block(progress: _BlockState) -> bool:
    return progress.claim_ids is None


def _margin_rows(progress: _BlockState) -> Iterator[tuple]:
    claim_ids = progress.claim_ids.to_pylist()
    labels = progress.block.labels.tolist()
    return (
        (n, claim_ids, labels, margin.tolist())
        for n, margin in progress.margins.items()
    )


def _update_margins(
    new_trees: Broadcast[dict[int, list[Tree]]], progress: _BlockState
) -> _BlockState:
    index = SplitBitmapIndex(progress.block.matrix)
    margins = {
        n: sum(
            (take_unchecked(tree.value, index.leaves_in(tree.shape)) for tree in trees),
            progress.margins[n],
        )
        for n, trees in new_trees.value.items()
    }
    return progress._replace(margins=progress.margins | margins)


def _propose_tree_shapes(
    work: Mapping[int, tuple[BoostParams, range]],
    turns: Mapping[int, int],
    progress: _BlockState,
) -> Iterator[tuple[int, list[TreeStructure]]]:
    run_rounds = _make_block_booster(progress)
    for n, block_id in turns.items():
        if block_id == progress.block.number:
            yield n, [shape for shape, _ in run_rounds(n, *work[n])]


def _compute_node_sums(
    work: Mapping[int, tuple[BoostParams, range]],
    proposed: Broadcast[dict[int, list[TreeStructure]]],
    progress: _BlockState,
) -> np.ndarray:
    """Return the block's fixed-point node sums for all proposed trees, stacked horizontally."""
    shapes = proposed.value
    run_rounds = _make_block_booster(progress)
    sums = [
        tree_sums for n in shapes for _, tree_sums in run_rounds(n, *work[n], shapes[n])
    ]
    return np.rint(np.hstack(sums) / _SUM_RESOLUTION).astype(np.int64)


def _make_block_booster(
    progress: _BlockState,
) -> Callable[..., Iterator[tuple[TreeStructure, np.ndarray]]]:
    """Build a boosting function for one block. Models share its random draws and bitmap index."""
    block_id, bins, labels = progress.block
    index, num_features, labels = (
        SplitBitmapIndex(bins),
        bins.shape[1],
        labels.astype(float),
    )

    @cache
    def draw_samples(seed: int, round_id: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng([seed % 2**64, round_id, block_id])
        return rng.random(len(bins)), rng.permutation(num_features)

    def run_local_rounds(
        model_id: int,
        params: BoostParams,
        rounds: range,
        shapes: Sequence[TreeStructure] = (),
    ) -> Iterator[tuple[TreeStructure, np.ndarray]]:
        """Yield each round's tree structure and leaf sums, using ``shapes`` or a local search."""
        margin = progress.margins[model_id].copy()
        constraints = params.limits.for_share(progress.share)
        class_weight = np.where(labels, params.denial_weight, 1.0)
        gradient, hessian, sampled, weight = row_stats = np.empty((4, len(bins)))
        for i, round_id in enumerate(rounds):
            row_draws, feature_order = draw_samples(params.seed, round_id)
            for start in range(0, len(bins), _ROWS_PER_TILE):
                tile = slice(start, start + _ROWS_PER_TILE)
                sampled[tile] = row_draws[tile] < params.row_share
                prob = (1 + np.tanh(margin[tile] * 0.5)) * 0.5
                np.multiply(class_weight[tile], sampled[tile], out=weight[tile])
                np.multiply(weight[tile], prob - labels[tile], out=gradient[tile])
                np.multiply(weight[tile] * prob, 1 - prob, out=hessian[tile])
            feature_subset = feature_order[
                : max(round(params.feature_share * num_features), 1)
            ]
            shape = (
                shapes[i]
                if shapes
                else find_tree_structure(bins, feature_subset, row_stats, constraints)
            )
            leaves = index.leaves_in(shape)
            sums = np.array(
                [np.bincount(leaves, stat, len(shape.cut)) for stat in row_stats]
            )
            margin += take_unchecked(
                params.learning_rate * constraints.newton_step(sums), leaves
            )
            yield shape, sums

    return run_local_rounds


def _settle(
    recipes: Sequence[BoostParams],
    shapes: Mapping[int, list[TreeStructure]],
    sums: np.ndarray,
) -> dict[int, list[Tree]]:
    node_counts = [
        len(shape.cut) for model_shapes in shapes.values() for shape in model_shapes
    ]
    tree_sums = iter(np.hsplit(sums, np.cumsum(node_counts)))
    return {
        n: [
            settle_tree(s, next(tree_sums), recipes[n].limits, recipes[n].learning_rate)
            for s in model_shapes
        ]
        for n, model_shapes in shapes.items()
    }
