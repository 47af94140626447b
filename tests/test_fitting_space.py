"""Test cache, shuffle and checkpoint storage during model fitting."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from claimsift.operators import boosting
from claimsift.operators.learners import BoostConfig
from claimsift.operators.training_set import TrainingSet
from tests.support.rows import create_df_from_columns


@pytest.fixture(scope="module")
def examples(spark):
    """Create ten features with twelve distinct values each, mimicking target-encoded columns."""
    rng = np.random.default_rng(0)
    matrix = rng.choice(rng.normal(size=12), (8000, 10))
    labels = (rng.logistic(size=len(matrix)) < matrix[:, 0]).astype(np.int32)
    return create_df_from_columns(spark, features=matrix.tolist(), is_denied=labels)


@pytest.fixture(scope="module")
def train(examples) -> TrainingSet:
    return TrainingSet.of(examples)


def test_boosting_keeps_one_checkpoint_and_removes_only_its_own(
    spark, train, monkeypatch
):
    def list_checkpoints() -> set[Path]:
        return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).iterdir())

    def spy_settle(*args):
        checkpoint_counts.append(len(list_checkpoints() - existing_checkpoints))
        return original_settle(*args)

    checkpoint_counts = []
    existing_checkpoints = list_checkpoints()
    original_settle = boosting._settle
    monkeypatch.setattr(boosting, "_settle", spy_settle)
    monkeypatch.setattr(boosting, "ROUNDS_PER_STEP", 1)
    monkeypatch.setattr(boosting, "STEPS_PER_CHECKPOINT", 2)
    BoostConfig(rounds=4).fit(train, 42)
    assert checkpoint_counts == [0, 1, 1, 1]
    assert (
        not list_checkpoints() - existing_checkpoints
        and train.rows.count() == train.size
    )


def test_cached_blocks_are_lossless(train):
    with train.cached() as cached_train:
        blocks = cached_train.blocks().collect()
    rows = train.rows.collect()
    assert np.vstack([block.matrix for block in blocks]).tolist() == [
        row.features for row in rows
    ]
    assert np.hstack([block.labels for block in blocks]).tolist() == [
        row.is_denied for row in rows
    ]
