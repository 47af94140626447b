"""Test block-based random forests against Spark ML's forest and their configured constraints."""

from dataclasses import astuple

import numpy as np
import pytest

from claimsift.operators import learners
from claimsift.operators.classifiers import LargeForestClassifier
from claimsift.operators.denial_model import DenialModel
from claimsift.operators.experiment import Experiment
from claimsift.operators.learners import ForestConfig, fit_all
from claimsift.operators.training_set import TrainingSet
from tests.support.compare import assert_same_rows
from tests.support.families import FAST_FOREST
from tests.support.rows import create_df_from_columns, create_sample_history


@pytest.fixture(scope="module")
def train(spark) -> TrainingSet:
    """Create enough rows for block-based training, with cardinality low enough for a bin per value."""
    rng = np.random.default_rng(0)
    matrix = rng.integers(0, [2, 9, 20, 1, 5], (60_000, 5)).astype(float)
    log_odds = matrix[:, 0] * matrix[:, 1] / 3 + np.abs(matrix[:, 2] - 9) / 4 - 3
    labels = (rng.logistic(size=len(matrix)) < log_odds).astype(np.int32)
    return TrainingSet.of(
        create_df_from_columns(spark, features=matrix.tolist(), is_denied=labels)
    )


def test_each_tree_uses_distinct_bootstrap_sample_of_full_data(train):
    forest = (
        ForestConfig(tree_count=40, max_depth=1, feature_rule="0.2")
        .fit(train, 42)
        .ensemble
    )
    assert len(set(forest.cover[forest.roots])) == 40
    assert forest.cover[forest.roots] == pytest.approx(train.size, rel=0.03)
    assert forest.value[forest.roots] == pytest.approx(0.5, abs=0.02)
    assert {0, 1, 2} <= set(forest.feature[~forest.is_leaf]) <= {0, 1, 2, 4}
    assert forest.is_leaf[forest.roots].any()
    children_cover = forest.cover[forest.children[~forest.is_leaf]].sum(axis=1)
    assert children_cover == pytest.approx(forest.cover[~forest.is_leaf])


def test_bootstrap_weights_are_poisson_and_features_per_split_rounds_up():
    params = ForestConfig().recipe((1.0, 1.0), seed=-1)
    frequencies = np.bincount(params.bootstrap(0, 0, 1_000_001))[:4] / 1_000_001
    assert frequencies == pytest.approx(
        np.array([1, 1, 1 / 2, 1 / 6]) / np.e, abs=0.002
    )
    expected_counts = {"sqrt": 9, "log2": 7, "0.3": 22, "0.5": 37, "all": 73}
    assert {
        r: params._replace(feature_rule=r).features_per_split(73)
        for r in expected_counts
    } == expected_counts


def test_large_forest_is_independent_of_parallelism(spark, train, monkeypatch):
    def fit_with_parallelism(parallelism: int) -> tuple:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        return astuple(fit_all([FAST_FOREST.baseline], train, 42)[0].ensemble)

    np.testing.assert_equal(fit_with_parallelism(1), fit_with_parallelism(13))


def test_large_forest_can_be_saved_loaded_and_explained(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(learners, "MAX_SPARK_ML_ROWS", 0)
    experiment = Experiment.prepare(create_sample_history(spark))
    [model] = experiment.fit_baselines([FAST_FOREST])
    model.save(str(tmp_path))
    loaded_model = DenialModel.load(spark, str(tmp_path))
    assert isinstance(loaded_model.classifier, LargeForestClassifier)
    assert_same_rows(
        experiment.score([loaded_model], "test"), experiment.score([model], "test")
    )

    explainer = loaded_model.explainer(experiment.train)
    passthrough_cols = ["denial_probability"]
    features_df = loaded_model.features.transform(
        loaded_model.score(experiment.train, batch_profile=False), passthrough_cols
    )
    attributions = (
        explainer.attribute(features_df, passthrough_cols).toArrow().to_pandas()
    )
    reconstructed_scores = explainer.base_value + np.stack(
        attributions.attribution
    ).sum(axis=1)
    np.testing.assert_allclose(
        reconstructed_scores, attributions.denial_probability, atol=1e-9
    )
